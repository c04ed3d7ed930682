"""Validation of the contact base and the activity logs before a refresh.

Both produce a report and a quarantine. Repeated rows of a log are equal in all columns, NULL
equal to NULL. Only rows whose hash repeats are compared in full, so the others are not
shuffled; a row copied millions of times is counted map-side. The quarantine keeps one row
per distinct failing row with its number of occurrences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.phones import is_valid_phone, phone_suffix
from contactflow.operators.validation import split_valid, with_reasons
from contactflow.session import run_dir
from contactflow.sources.files import require_new_location
from contactflow.sources.tables import table

BASE_CHANNELS = ("sms", "ivr", "inb", "out", "blaster", "whatsapp")
SPAN_START = "2026-09-01 00:00:00"
SPAN_END = "2026-12-01 00:00:00"

# Per log: phone, time and (attempts, contacts, no-contacts) columns.
LOG_COLUMNS = {
    "sms_log": ("phone", "date_last_sms", ("sms", "cto_sms", "no_cto_sms")),
    "ivr_log": ("phone", "date_last_ivr", ("ivr", "transferred", "no_cto_ivr")),
    "call_log": ("phone", "date_last_call", ("calls", "cto_calls", "no_cto_calls")),
    "whatsapp_log": (None, "MES_CREATION_DATE", ()),
}
LOG_CHECKS = ("null_phone", "null_time", "outside_span", "repeat", "null_counter", "negative_counter",
              "counter_sum", "bad_phone")


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def base_checks(base: DataFrame) -> dict[str, Column]:
    counters = [f.name for f in base.schema.fields if f.dataType.typeName() == "long"]
    apto, reason = F.col("apto"), F.col("motivo_no_apto")
    sums = [(F.col(f"cto_{c}") + F.col(f"no_cto_{c}")) != F.col(c) for c in BASE_CHANNELS]
    return {
        "phone_format": ~is_valid_phone(F.col("phone")),
        "network_null": F.col("network").isNull(),
        "apto_value": ~apto.isin(0, 1),
        "reason_mismatch": ((apto == 0) & reason.isNull()) | ((apto == 1) & reason.isNotNull()),
        "negative_counter": _any([F.col(c) < 0 for c in counters]),
        "counter_sum": _any(sums),
    }


def checked_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = table(spark, tables_dir, "contact_base")
    return with_reasons(base, base_checks(base))


def base_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact-base rows breaking any rule, with all their reasons sorted."""
    _, bad = split_valid(checked_base(spark, tables_dir))
    return bad.select("phone", "reasons")


def run_base_validation(spark: SparkSession, tables_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Write the rows without reasons as the valid base and the others, in full, with reasons."""
    require_new_location(tables_dir, valid_path, quarantine_path)
    good, bad = split_valid(checked_base(spark, tables_dir))
    good.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def _log_checks(df: DataFrame, log_name: str) -> dict[str, Column]:
    phone_col, ts_col, counters = LOG_COLUMNS[log_name]
    phone = phone_suffix(F.col("MES_FROM")) if phone_col is None else F.col(phone_col)
    ts = F.col(ts_col)
    span = (ts < F.lit(SPAN_START).cast("timestamp_ntz")) | (ts >= F.lit(SPAN_END).cast("timestamp_ntz"))
    if counters:
        a, c, n = (F.col(x) for x in counters)
        null_counter = a.isNull() | c.isNull() | n.isNull()
        negative = _any([a < 0, c < 0, n < 0])
        counter_sum = (c + n) != a
    else:
        null_counter = negative = counter_sum = F.lit(False)
    return {
        "null_phone": phone.isNull(),
        "null_time": ts.isNull(),
        "outside_span": span,
        "null_counter": null_counter,
        "negative_counter": negative,
        "counter_sum": counter_sum,
        "bad_phone": phone.isNotNull() & ~is_valid_phone(phone),
    }


def _occurrences(df: DataFrame) -> DataFrame:
    """The distinct rows of `df` and how often each occurs. The repeated hashes are written first:
    Spark then knows their size, and broadcasts them only if they are few."""
    spark, hashed = df.sparkSession, df.withColumn("_hash", F.xxhash64(*df.columns))
    folder = run_dir(spark, "repeated")
    hashed.groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(folder)
    repeated = spark.read.schema("_hash bigint").parquet(folder)
    once = hashed.join(repeated, "_hash", "left_anti").select(*df.columns, F.lit(1).cast("bigint").alias("occurrences"))
    again = hashed.join(repeated, "_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return once.unionByName(again)


def checked_log(spark: SparkSession, tables_dir: str, log_name: str) -> DataFrame:
    """Distinct rows of a log with their occurrence count and failed checks ('repeat' when a
    row occurs more than once)."""
    distinct = _occurrences(table(spark, tables_dir, log_name))
    checks = {**_log_checks(distinct, log_name), "repeat": F.col("occurrences") > 1}
    return with_reasons(distinct, checks, "checks")


def _failures(rows: DataFrame, log_name: str, total: Column, copies_only: bool = False) -> DataFrame:
    """One row per check of a log: how many of its `total` rows fail it. `copies_only` tells
    that the occurrences of rows marked 'repeat' leave out the first one already."""
    n = F.col("occurrences")
    aggs = [total.alias("total")]
    for check in LOG_CHECKS:
        failed_rows = n - 1 if check == "repeat" and not copies_only else n
        aggs.append(F.sum(F.when(F.array_contains("checks", check), failed_rows).otherwise(0)).alias(check))
    return rows.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(log_name).alias("log_name"), F.lit(c).alias("check_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failed"),
                 F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))
        for c in LOG_CHECKS])))


def activity_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each check per activity log, with the log's total rows."""
    return reduce(DataFrame.unionByName, [
        _failures(checked_log(spark, tables_dir, log_name), log_name, F.sum("occurrences")) for log_name in LOG_COLUMNS])


def run_activity_log_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """Write each log's failing rows (distinct rows with occurrences and checks) under
    `quarantine_dir/<log>` and return the report, which is counted from what was written. The
    first copy of a repeated row does not fail as a repeat, so it is left out, or kept apart
    with the other checks it fails."""
    require_new_location(tables_dir, quarantine_dir)
    reports = []
    for log_name in LOG_COLUMNS:
        checked = checked_log(spark, tables_dir, log_name)
        n, checks = F.col("occurrences"), F.col("checks")
        copies = F.array(F.struct(F.lit(1).cast("bigint").alias("occurrences"), F.array_remove(checks, "repeat").alias("checks")),
                         F.struct((n - 1).alias("occurrences"), checks.alias("checks")))
        rows = [c for c in checked.columns if c not in ("occurrences", "checks")]
        path = f"{quarantine_dir}/{log_name}"
        checked.select(*rows, F.inline(copies)).where((F.size("checks") > 0) & (F.col("occurrences") > 0)).write.mode("overwrite").parquet(path)
        total = F.lit(table(spark, tables_dir, log_name).count())
        reports.append(_failures(spark.read.parquet(path), log_name, total, copies_only=True))
    return reduce(DataFrame.unionByName, reports)
