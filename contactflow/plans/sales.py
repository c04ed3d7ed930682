"""Sales refresh and the mailbox/sales reports.

The mailbox is a table of messages (time, sender, attachments); routes say which senders
report for which campaign. Decoded report sheets arrive as `report_cells` rows. The refresh
routes the run date's messages, keeps workbook attachments, finds each campaign's last
non-empty report and replaces the month so far in the sales table.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import as_date, month_start, ntz
from contactflow.operators import mail as M
from contactflow.operators import sales as SA
from contactflow.operators.tables import reload, upsert, upsert_parts
from contactflow.session import shared_dir
from contactflow.sources.files import require_new_location
from contactflow.sources.tables import table
from contactflow.sources.workbook import read_sheets

SALES_KEY = ("campaign", "numero_de_venta")
BATCH_ORDER = ("received_ts", "message_id", "attachment_no", "row_no")


def _picked(spark: SparkSession, tables_dir: str, as_of: date | str) -> DataFrame:
    routed = M.route(table(spark, tables_dir, "mail_messages"), table(spark, tables_dir, "mail_routes"), as_of)
    return M.kept_attachments(routed)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.decode_reports(table(spark, tables_dir, "report_cells"))


def _cells(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """The reports' cells, from the workbooks saved in `reports_dir` or else from `report_cells`."""
    return SA.saved_reports(read_sheets(spark, reports_dir)) if reports_dir else table(spark, tables_dir, "report_cells")


def mail_route(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF) -> DataFrame:
    """Run-date messages paired with every campaign that lists their sender."""
    routed = M.route(table(spark, tables_dir, "mail_messages"), table(spark, tables_dir, "mail_routes"), as_of)
    return routed.select("message_id", "campaign", "sender", "received_ts")


def attachment_intake(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF) -> DataFrame:
    """Kept workbook attachments per campaign with their running sequence and saved name."""
    return _picked(spark, tables_dir, as_of).select("campaign", "message_id", "attachment_no", "file_name", "seq",
                                                    "saved_name")


def reporting_calendar(spark: SparkSession, tables_dir: str, days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Run values of each mailbox day: month start, days since it, window bounds, period label."""
    d = F.col("run_date")
    days_back = F.date_sub(d, days)
    return (table(spark, tables_dir, "mail_messages").select(F.to_date("received_ts").alias("run_date")).distinct()
            .select("run_date", F.trunc(d, "MM").alias("month_start"),
                    F.datediff(d, F.trunc(d, "MM")).alias("count_days"),
                    days_back.cast("timestamp_ntz").alias("window_start"),
                    F.date_add(d, 1).cast("timestamp_ntz").alias("window_end"),
                    F.date_format(days_back, "yyyyMM").alias("periodo")))


def mail_intake_audit(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF) -> DataFrame:
    """Per run-date message: campaigns reached, attachments, workbooks, kept and skipped.

    One pass over the mailbox: each message is outer-joined to the route addresses (a few
    rows) and grouped back to one row; its campaign list is bounded by the number of routes."""
    messages = M.messages_on(table(spark, tables_dir, "mail_messages"), as_of)
    addresses = M.route_addresses(table(spark, tables_dir, "mail_routes"))
    routed = messages.join(addresses, F.lower(messages["sender"]) == addresses["address"], "left")
    per_msg = routed.groupBy("message_id").agg(
        F.first("sender").alias("sender"), F.first("attachments").alias("attachments"),
        F.sort_array(F.collect_set("campaign")).alias("campaigns"))

    def is_book(a):
        return F.lower(M.extension(a["file_name"])) == S.REPORT_EXTENSION

    attachments = F.size("attachments")
    workbooks = F.size(F.filter("attachments", is_book))
    return per_msg.select("message_id", "sender", "campaigns", attachments.alias("attachments"),
                          workbooks.alias("workbooks"), (workbooks * F.size("campaigns")).alias("kept"),
                          (attachments - workbooks).alias("skipped"))


def sales_report_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report data row as a typed sales row, by its layout."""
    return _decoded(spark, tables_dir)


def sales_workbook_scan(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Every data row of the report workbooks saved in `reports_dir` as a typed sales row."""
    # Decoding reads the cells twice (headers, then rows): checkpointed, so files are opened once.
    shared_dir(spark)
    return SA.decode_reports(SA.saved_reports(read_sheets(spark, reports_dir)).checkpoint())


def latest_report_per_campaign(spark: SparkSession, tables_dir: str,
                               as_of: date | str = S.SAMPLE_AS_OF) -> DataFrame:
    """Per campaign, the run date's last non-empty report: the one that decides the month."""
    return SA.latest_reports(_picked(spark, tables_dir, as_of), _cells(spark, tables_dir), as_of)


def refreshed_sales(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                    run_ts: datetime = S.SAMPLE_RUN_TS, reports_dir: str | None = None) -> DataFrame:
    return SA.refresh_month(table(spark, tables_dir, "sales_loaded"), _cells(spark, tables_dir, reports_dir),
                            _picked(spark, tables_dir, as_of), as_of, run_ts)


def sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole new sales table after replacing each reporting campaign's month so far."""
    return refreshed_sales(spark, tables_dir)


def run_sales_refresh(spark: SparkSession, tables_dir: str, output_path: str, attachments_dir: str,
                      as_of: date | str, run_ts: datetime, reports_dir: str | None = None) -> dict:
    """The sales job: build the whole new table and write it to a new location, then store the
    kept attachments per campaign under their sequence names. An unreadable date cell stops it
    with the current table and the attachments stored earlier as they were. With `reports_dir`, the
    reports are read from the workbooks saved there. Returns `count_days` (days since the month
    start) for the downstream sold-phone jobs."""
    require_new_location(tables_dir, output_path, attachments_dir)
    refreshed_sales(spark, tables_dir, as_of, run_ts, reports_dir).write.mode("overwrite").parquet(output_path)
    M.store_attachments(_picked(spark, tables_dir, as_of), _cells(spark, tables_dir, reports_dir), attachments_dir)
    d = as_date(as_of)
    return {"output": output_path, "attachments": attachments_dir, "count_days": (d - month_start(d)).days}


def _batch(spark: SparkSession, tables_dir: str, as_of: date | str, run_ts: datetime) -> DataFrame:
    picked = _picked(spark, tables_dir, as_of)
    # The day's decoded rows feed both the keyed and the NULL-key branches of the merge:
    # checkpointed once so the reports are decoded once.
    return SA.campaign_rows(SA.decode_picked(_cells(spark, tables_dir), picked), picked, run_ts).checkpoint()


def sales_upsert(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                 run_ts: datetime = S.SAMPLE_RUN_TS) -> DataFrame:
    """The day's decoded report rows merged into the sales table on (campaign, sale number)."""
    batch = _batch(spark, tables_dir, as_of, run_ts)
    return upsert(table(spark, tables_dir, "sales_loaded"), batch, SALES_KEY, BATCH_ORDER)


def sales_reload(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                 run_ts: datetime = S.SAMPLE_RUN_TS) -> DataFrame:
    """The sales table emptied and reloaded from the day's report rows, one row per key."""
    batch = _batch(spark, tables_dir, as_of, run_ts)
    return reload(batch, SALES_KEY, BATCH_ORDER).select(*SA.SALES_TABLE_COLUMNS)


def sales_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshed sales per campaign, sale day and final status."""
    s = refreshed_sales(spark, tables_dir)
    return s.groupBy("campaign", F.to_date("fecha_de_venta").alias("day"), "estado_final").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("numero_de_venta").alias("sale_numbers"))


def advisor_month_to_date(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF) -> DataFrame:
    """Advisors ranked by month-to-date sales within each campaign."""
    s = refreshed_sales(spark, tables_dir).where(F.col("fecha_de_venta") >= ntz(month_start(as_of)))
    per = s.groupBy("campaign", "cedula").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("estado_final") == "APROBADA", 1)).alias("approved"),
        F.max("nombre_del_asesor").alias("advisor_name"))
    # One row per advisor after the aggregation, so each campaign's ranking sees only its staff.
    w = W.partitionBy("campaign").orderBy(F.col("sales").desc(), F.col("cedula").asc_nulls_last())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def sales_reconciliation(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                         run_ts: datetime = S.SAMPLE_RUN_TS) -> DataFrame:
    """Per (campaign, sale number) of reporting campaigns: added, removed, changed or same."""
    start = ntz(month_start(as_of))
    picked = _picked(spark, tables_dir, as_of)
    cells = _cells(spark, tables_dir)
    winners = SA.latest_reports(picked, cells, as_of).checkpoint()
    campaigns = winners.select("campaign")
    old = (table(spark, tables_dir, "sales_loaded").join(campaigns, on="campaign", how="left_semi")
           .where(F.col("fecha_de_venta") >= start))
    new = (SA.campaign_rows(SA.decode_picked(cells, winners), winners, run_ts, cut_mobile_account=True)
           .where(F.col("fecha_de_venta") >= start))
    values = [c for c in S.SALES_COLUMNS if c != "numero_de_venta"]

    def side(df: DataFrame, flag: str) -> DataFrame:
        return (df.where(F.col("numero_de_venta").isNotNull())
                .groupBy("campaign", "numero_de_venta", F.struct(*values).alias("tup"))
                .agg(F.count(F.lit(1)).alias(f"{flag}_n")))

    both = side(old, "old").join(side(new, "new"), on=["campaign", "numero_de_venta", "tup"], how="full")
    per = both.groupBy("campaign", "numero_de_venta").agg(
        F.coalesce(F.sum("old_n"), F.lit(0)).alias("old_rows"),
        F.coalesce(F.sum("new_n"), F.lit(0)).alias("new_rows"),
        F.count("old_n").alias("_ot"), F.count("new_n").alias("_nt"),
        F.count(F.when(F.col("old_n").isNotNull() & F.col("new_n").isNotNull(), 1)).alias("_common"))
    status = (F.when(F.col("_ot") == 0, "added").when(F.col("_nt") == 0, "removed")
              .when((F.col("_common") == F.col("_ot")) & (F.col("_common") == F.col("_nt")), "same")
              .otherwise("changed"))
    return per.select("campaign", "numero_de_venta", status.alias("status"),
                      F.col("old_rows").cast("bigint"), F.col("new_rows").cast("bigint"))


def run_sales_upsert(spark: SparkSession, tables_dir: str, output_path: str, as_of: date | str,
                     run_ts: datetime) -> str:
    """Write the sales table merged with the day's report rows (by campaign and sale number,
    later rows winning) to `output_path`, a new location: the merge reads the current table,
    so it is never written over it."""
    require_new_location(tables_dir, output_path)
    sales_upsert(spark, tables_dir, as_of, run_ts).write.mode("overwrite").parquet(output_path)
    return output_path


def run_sales_upsert_parts(spark: SparkSession, tables_dir: str, sales_path: str, as_of: date | str,
                           run_ts: datetime) -> str:
    """Merge the day's report rows into the sales table at `sales_path` itself, which `write_parts`
    made by SALES_KEY. Only the parts with the day's sale numbers are read and written."""
    require_new_location(tables_dir, sales_path)
    upsert_parts(_batch(spark, tables_dir, as_of, run_ts), sales_path, SALES_KEY, BATCH_ORDER)
    return sales_path


def run_sales_reload(spark: SparkSession, tables_dir: str, target_path: str, as_of: date | str,
                     run_ts: datetime) -> str:
    """Replace the whole table at `target_path` with the day's report rows, one row per key.
    The new rows are built from the mailbox tables only and checkpointed before the write, so
    the target can be overwritten in place; a rerun writes the same table."""
    reloaded = sales_reload(spark, tables_dir, as_of, run_ts).checkpoint()
    reloaded.write.mode("overwrite").parquet(target_path)
    return target_path
