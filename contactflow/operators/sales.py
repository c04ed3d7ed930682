"""Sales reports: decode workbook rows into typed sales by layout, pick each campaign's
deciding report and replace the month so far.

A report is identified by (message_id, attachment_no); its first sheet arrives as rows of
text cells, row 1 holding the headers. The layout (home or mobile) is read from the fourth
header. Cells are taken by position, as the campaigns' report templates fix them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import month_start, ntz, parse_sale_time

REPORT_KEY = ("message_id", "attachment_no")
SALES_TABLE_COLUMNS = ("campaign", *S.SALES_COLUMNS, "upload_at")


def saved_reports(sheets: DataFrame) -> DataFrame:
    """Sheet rows of report workbooks saved as `<message_id>_<attachment_no>.xlsx`, as the report
    cells that the decoding reads. Another file name raises."""
    def number(group: int):
        return F.regexp_extract("source_file", r"^([0-9]+)_([0-9]+)\.[^.]*$", group)

    bad = F.raise_error(F.concat(F.lit("not a saved report: "), F.col("source_file"))).cast("bigint")
    return sheets.select(F.when(number(1) != "", number(1).cast("bigint")).otherwise(bad).alias("message_id"),
                         number(2).try_cast("int").alias("attachment_no"), "row_no", "cells")


def report_layouts(cells: DataFrame, marker: str = S.MOBILE_LAYOUT_MARKER) -> DataFrame:
    """(message_id, attachment_no, layout) from each report's header row."""
    header = cells.where(F.col("row_no") == 1)
    return header.groupBy(*REPORT_KEY).agg(
        F.max(F.get(F.col("cells"), 3) == marker).alias("_mobile")).select(
        *REPORT_KEY, F.when(F.col("_mobile"), F.lit("mobile")).otherwise(F.lit("home")).alias("layout"))


def decode_reports(cells: DataFrame, strict: bool = True) -> DataFrame:
    """One typed sales row per data row (row_no > 1); cells by position, missing ones NULL.
    fecha_de_venta accepts a day serial, 'yyyy-MM-dd HH:mm:ss' text or a blank; anything else
    raises when `strict`."""
    data = cells.where(F.col("row_no") > 1)
    j = data.join(report_layouts(cells), on=list(REPORT_KEY), how="left").withColumn(
        "layout", F.coalesce(F.col("layout"), F.lit("home")))

    def cell(i: int):
        return F.get(F.col("cells"), i)

    values = {
        "fecha_de_venta": parse_sale_time(cell(0), strict),
        **{name: cell(i) for i, name in enumerate(S.SALES_COLUMNS) if 0 < i < 8},
        "cuenta": F.when(F.col("layout") == "home", cell(8)),
    }
    return j.select("message_id", "attachment_no", "row_no", "layout",
                    *[v.alias(k) for k, v in values.items()])


def report_sizes(cells: DataFrame, reports: DataFrame, cutoff: date) -> DataFrame:
    """Per report of `reports`: data rows and rows dated on or after `cutoff`. Every date cell
    is parsed strictly (the date is the first cell in both layouts), so an unreadable one
    fails the job before anything is written."""
    data = cells.where(F.col("row_no") > 1).join(reports.select(*REPORT_KEY).distinct(), on=list(REPORT_KEY),
                                                 how="left_semi")
    when_sold = parse_sale_time(F.get(F.col("cells"), 0))
    return data.groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count(F.when(when_sold >= ntz(cutoff), 1)).alias("month_rows"))


def latest_reports(picked: DataFrame, cells: DataFrame, as_of: date | str) -> DataFrame:
    """Per campaign, the last picked report (by received_ts, message_id, attachment_no) with at
    least one data row. A report holding only older sales still wins, and empties the month."""
    sizes = report_sizes(cells, picked, month_start(as_of))
    reports = picked.select("campaign", *REPORT_KEY, "received_ts").join(sizes, on=list(REPORT_KEY))
    last = reports.where(F.col("data_rows") >= 1).groupBy("campaign").agg(
        F.max(F.struct("received_ts", "message_id", "attachment_no", "data_rows", "month_rows")).alias("_r"))
    return last.select("campaign", *[F.col(f"_r.{c}").alias(c)
                                     for c in ("message_id", "attachment_no", "received_ts", "data_rows", "month_rows")])


def decode_picked(cells: DataFrame, reports: DataFrame, strict: bool = True) -> DataFrame:
    """Decode only the rows of the given reports (a semi join on the report key first)."""
    mine = cells.join(reports.select(*REPORT_KEY).distinct(), on=list(REPORT_KEY), how="left_semi")
    return decode_reports(mine, strict)


def campaign_rows(decoded: DataFrame, picked: DataFrame, upload_at: datetime,
                  cut_mobile_account: bool = False) -> DataFrame:
    """Decoded rows with their campaign (a report routed to two campaigns counts for both),
    the report's received time for ordering, and the load timestamp."""
    rows = decoded.join(picked.select("campaign", *REPORT_KEY, "received_ts"), on=list(REPORT_KEY))
    if cut_mobile_account:
        rows = rows.withColumn("cuenta", F.when(F.col("campaign") != S.CAMPAIGN_MOBILE, F.col("cuenta")))
    return rows.withColumn("upload_at", ntz(upload_at))


def refresh_month(loaded: DataFrame, cells: DataFrame, picked: DataFrame, as_of: date | str,
                  run_ts: datetime) -> DataFrame:
    """The whole new sales table: for each campaign with a deciding report, its rows dated
    before the month start (or undated) plus the report's rows dated in the month; other
    campaigns unchanged."""
    from contactflow.operators.tables import replace_since

    start = month_start(as_of)
    # One row per campaign, read by three branches below: materialised once.
    winners = latest_reports(picked, cells, as_of).checkpoint()
    rows = campaign_rows(decode_picked(cells, winners), winners, run_ts, cut_mobile_account=True)
    kept = rows.where(F.col("fecha_de_venta") >= ntz(start)).select(*SALES_TABLE_COLUMNS)
    return replace_since(loaded.select(*SALES_TABLE_COLUMNS), kept, "fecha_de_venta", start,
                         scope=winners, scope_keys=("campaign",))
