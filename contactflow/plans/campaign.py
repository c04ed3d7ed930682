"""Jobs that bring leads, sales and contact activity together.

Sold phones leave the calling lists (`sold_phone_lists`), the whole day runs as one job
(`run_daily_campaign`), and three reports follow the money: which channel led to each sale,
what became of each lead workbook, and which phones are still offered although their owner
bought or opted out under another number.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import as_date, month_start, ntz
from contactflow.functions.phones import normalize_phone
from contactflow.operators.logs import attempts
from contactflow.operators.tables import commit_version, read_current, upsert
from contactflow.plans import contact_base, exports, leads
from contactflow.plans.activity import phone_last_touch
from contactflow.plans.clusters import row_phone_sets
from contactflow.plans.sales import refreshed_sales
from contactflow.sources.files import require_new_location
from contactflow.sources.tables import table

SAMPLE_COUNT_DAYS = (S.SAMPLE_AS_OF - month_start(S.SAMPLE_AS_OF)).days


def sale_phones(purchases: DataFrame) -> DataFrame:
    """The distinct valid phones of each sale number."""
    phones = purchases.select("numero_de_venta", normalize_phone(F.col("phone")).alias("phone"))
    return phones.where(F.col("numero_de_venta").isNotNull() & (F.col("phone") != "")).distinct()


def sold_lists(sales: DataFrame, purchases: DataFrame, as_of: date | str, count_days: int) -> DataFrame:
    """One row per sold-phone list and phone; `in_period` marks phones with a sale dated in the
    `count_days` before `as_of` or later. Sales are reduced to one row per number and list
    before they meet their phones."""
    kind = F.col("tipo_de_venta")
    list_name = (F.when(F.col("campaign") == S.CAMPAIGN_HOME, "ventas_hog").when(kind == "PORTABILIDAD", "ventas_port")
                 .when(kind == "MIGRACION", "ventas_mig").otherwise("ventas_other"))
    recent = F.coalesce(F.col("fecha_de_venta") >= ntz(as_date(as_of) - timedelta(days=count_days)), F.lit(False))
    sold = sales.groupBy("numero_de_venta", list_name.alias("list_name")).agg(F.max(recent).alias("in_period"))
    return (sold.join(sale_phones(purchases), on="numero_de_venta").groupBy("list_name", "phone")
            .agg(F.max("in_period").alias("in_period")))


def sold_phone_lists(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                     count_days: int = SAMPLE_COUNT_DAYS, run_ts: datetime = S.SAMPLE_RUN_TS) -> DataFrame:
    """Phones of customers who bought, on the portability, migration, home or other list."""
    return sold_lists(refreshed_sales(spark, tables_dir, as_of, run_ts), table(spark, tables_dir, "purchase_phones"),
                      as_of, count_days)


def run_sold_phone_lists(spark: SparkSession, tables_dir: str, output_path: str, as_of: date | str, count_days: int,
                         run_ts: datetime) -> str:
    """Write the lists to `output_path`, a new location, with the columns (list_name, phone)
    that the suppression rules read."""
    require_new_location(tables_dir, output_path)
    sold_phone_lists(spark, tables_dir, as_of, count_days, run_ts).write.mode("overwrite").parquet(output_path)
    return output_path


def _screened_base(spark: SparkSession, tables_dir: str, merged: DataFrame, sold: DataFrame, as_of: date | str,
                   days: int) -> DataFrame:
    """The contact-base refresh of `merged`, with `sold` added to the suppression lists."""
    suppression = table(spark, tables_dir, "suppression_entries").select("list_name", "phone")
    logs = [table(spark, tables_dir, name) for name in ("sms_log", "ivr_log", "call_log", "whatsapp_log")]
    return contact_base.refresh(merged, suppression.unionByName(sold.select("list_name", "phone")), *logs, as_of, days)


def daily_campaign_run(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                       run_ts: datetime = S.SAMPLE_RUN_TS, days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The contact base after a whole day: new lead phones are in it and already screened, and
    phones sold in the day's reports are out of the calling lists."""
    merged = leads.merge_into_base(table(spark, tables_dir, "contact_base"), leads.lead_intake(spark, tables_dir, as_of))
    count_days = (as_date(as_of) - month_start(as_of)).days
    sold = sold_phone_lists(spark, tables_dir, as_of, count_days, run_ts)
    return _screened_base(spark, tables_dir, merged, sold, as_of, days)


def run_daily_campaign(spark: SparkSession, tables_dir: str, lead_table: str, output_dir: str, as_of: date | str,
                       run_ts: datetime, days: int) -> dict[str, str]:
    """The whole day as one job: upsert the day's leads into the versioned `lead_table`, then
    write the sales table, the sold-phone lists, the refreshed base and the dialler files
    below `output_dir`, a new location. Each step reads what the one before wrote. All of it
    depends on the inputs and parameters alone, so a rerun after a stop gives the same tables."""
    require_new_location(tables_dir, lead_table, output_dir)
    out = {name: f"{output_dir.rstrip('/')}/{name}" for name in ("sales", "sold_phones", "contact_base", "dialler")}

    day_leads = leads.lead_intake(spark, tables_dir, as_of)
    known = read_current(spark, lead_table, day_leads.schema)
    out["leads"] = commit_version(upsert(known, day_leads, leads.LEAD_KEY, ["upload_date", "source_row"]), lead_table)

    refreshed_sales(spark, tables_dir, as_of, run_ts).write.mode("overwrite").parquet(out["sales"])
    count_days = (as_date(as_of) - month_start(as_of)).days
    sold_lists(spark.read.parquet(out["sales"]), table(spark, tables_dir, "purchase_phones"), as_of,
               count_days).write.mode("overwrite").parquet(out["sold_phones"])

    merged = leads.merge_into_base(table(spark, tables_dir, "contact_base"), day_leads)
    _screened_base(spark, tables_dir, merged, spark.read.parquet(out["sold_phones"]), as_of,
                   days).write.mode("overwrite").parquet(out["contact_base"])
    exports.export_dialler_list(exports.dialler_list(spark.read.parquet(out["contact_base"])), out["dialler"])
    return out


def sale_attribution(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                     run_ts: datetime = S.SAMPLE_RUN_TS) -> DataFrame:
    """Each sale with the last contact on any of its phones up to the sale, and its channel.

    Contacts and moments of sale are merged by time for each phone and day, and the latest contact is
    carried forward, from day to day by one row each. So a busy number with many sales and many
    contacts takes as many rows as it has moments, and no task holds more than one of its days."""
    sales = (refreshed_sales(spark, tables_dir, as_of, run_ts)
             .where(F.col("numero_de_venta").isNotNull() & F.col("fecha_de_venta").isNotNull())
             .groupBy("campaign", "numero_de_venta").agg(F.max("fecha_de_venta").alias("sold_at")).checkpoint())
    sold = sales.join(sale_phones(table(spark, tables_dir, "purchase_phones")), on="numero_de_venta")
    moments = sold.select("phone", F.col("sold_at").alias("at")).distinct()
    # Channels by their place in the alphabet, negated: the greatest (time, place) is the latest
    # contact and, among several at that time, the first channel name.
    names = ["calls", "ivr", "sms", "whatsapp"]
    place = -F.array_position(F.array(*[F.lit(n) for n in names]), F.col("source"))
    contacts = (attempts(spark, tables_dir).where(F.col("is_contact") & F.col("phone").isNotNull() & F.col("ts").isNotNull())
                .groupBy("phone", "ts").agg(F.max(place).alias("place")).join(moments, on="phone", how="left_semi"))
    events = (contacts.select("phone", F.col("ts").alias("at"), F.struct("ts", "place").alias("contact"), F.lit(False).alias("is_sale"))
              .unionByName(moments.withColumn("is_sale", F.lit(True)), allowMissingColumns=True).withColumn("day", F.to_date("at")))
    so_far = Window.partitionBy("phone", "day").orderBy("at", "is_sale").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("contact", F.last("contact", ignorenulls=True).over(so_far))
    days_before = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy("phone", "day").agg(F.max("contact").alias("latest")).select(
        "phone", "day", F.last("latest", ignorenulls=True).over(days_before).alias("before"))
    reached = events.where("is_sale").join(daily, on=["phone", "day"]).select(
        "phone", F.col("at").alias("sold_at"), F.coalesce("contact", "before").alias("contact"))
    last = sold.join(reached, on=["phone", "sold_at"]).groupBy("campaign", "numero_de_venta").agg(F.max("contact").alias("contact"))
    channel = F.get(F.array(*[F.lit(n) for n in names]), (-F.col("contact.place") - 1).cast("int"))
    # Campaigns can be NULL, which a plain equality would leave without its contact.
    same = F.col("s.campaign").eqNullSafe(F.col("l.campaign")) & (F.col("s.numero_de_venta") == F.col("l.numero_de_venta"))
    return sales.alias("s").join(last.alias("l"), same, "left").select(
        "s.campaign", "s.numero_de_venta", "sold_at", F.col("contact.ts").alias("contact_ts"), channel.alias("channel"))


def lead_funnel(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                run_ts: datetime = S.SAMPLE_RUN_TS) -> DataFrame:
    """Per lead workbook: phones delivered, attempted, contacted and sold, with their rates."""
    delivered = leads.lead_intake(spark, tables_dir, as_of).select("source_file", "phone")
    touched = phone_last_touch(spark, tables_dir).select("phone", "last_attempt", "last_contact")
    sold = (sold_phone_lists(spark, tables_dir, as_of, run_ts=run_ts).select("phone").distinct()
            .withColumn("is_sold", F.lit(True)))
    per = (delivered.join(touched, on="phone", how="left").join(sold, on="phone", how="left").groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("phones"), F.count("last_attempt").alias("attempted"),
                F.count("last_contact").alias("contacted"), F.count("is_sold").alias("sold")))
    return per.withColumns({
        "contact_rate": F.when(F.col("attempted") > 0, F.col("contacted") / F.col("attempted")),
        "sale_rate": F.col("sold") / F.col("phones")})


def owner_suppression_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones still offered for calling whose owner, by identification number in the lead
    workbooks, has another phone on a sold list or the blacklist."""
    owned = (row_phone_sets(table(spark, tables_dir, "lead_rows")).where(F.col("ident").isNotNull())
             .select("ident", F.explode("phones").alias("phone")).distinct())
    name = F.col("list_name")
    listed = (table(spark, tables_dir, "suppression_entries")
              .where((name.startswith(S.SOLD_LIST_PREFIX) | (name == S.BLACKLIST)) & F.col("phone").isNotNull())
              .select("phone", "list_name").distinct())
    # At most one row per identification number and list, however many phones it has.
    flagged = owned.join(listed, on="phone").select("ident", "list_name").distinct()
    callable_phones = contact_base.eligibility_refresh(spark, tables_dir).where(F.col("apto") == 1).select("phone")
    offered = owned.join(callable_phones, on="phone", how="left_semi")
    return offered.join(flagged, on="ident").groupBy("phone").agg(
        F.count_distinct("ident").alias("owners"), F.sort_array(F.collect_set("list_name")).alias("lists"))
