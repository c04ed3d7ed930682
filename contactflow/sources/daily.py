"""Activity logs condensed to one row per day, phone and labels.

A condensed log has the columns of the log it comes from: counters are added up and the time
is the latest of the day, so every trailing-window summary gives the same result from either,
reading a fraction of the rows. (Windows begin and end at midnight.) Each log has one folder
per day; a day is condensed once and then only read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import Window, as_date
from contactflow.operators.activity import MESSAGES, in_window
from contactflow.sources.files import child_names, local_path, require_new_location
from contactflow.sources.tables import table, table_path

# Columns that are added up; call rows with and without a contact stay apart, since the last
# contact is the latest of the former.
COUNTERS = {
    "sms_log": ("sms", "cto_sms", "no_cto_sms"),
    "ivr_log": ("ivr", "transferred", "no_cto_ivr"),
    "call_log": ("calls", "cto_calls", "no_cto_calls"),
    "whatsapp_log": (MESSAGES,),
}


def condense(log: DataFrame, name: str) -> DataFrame:
    """`log` with one row per day and combination of its other columns. Rows without a time are
    in no window and left out. Only sums and latest times are kept per group, so the raw rows
    are combined in every task before they are shuffled."""
    ts, counters = S.LOG_TIME_COLUMNS[name], COUNTERS[name]
    if MESSAGES in counters:
        log = log.withColumn(MESSAGES, F.lit(1).cast("bigint"))
    labels = [c for c in log.columns if c not in (ts, S.LOG_DAY_COLUMN, *counters)]
    apart = [F.coalesce(F.col("cto_calls") >= 1, F.lit(False)).alias("_contact")] if name == "call_log" else []
    days = log.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias(S.LOG_DAY_COLUMN), *labels, *apart)
    return days.agg(*(F.sum(c).alias(c) for c in counters), F.max(ts).alias(ts)).drop("_contact")


def condensed_days(store_dir: str, name: str) -> set[date]:
    """The days of log `name` that `store_dir` holds."""
    folders = child_names(local_path(table_path(store_dir, name)))
    return {date.fromisoformat(f.split("=")[1]) for f in folders if f.startswith(f"{S.LOG_DAY_COLUMN}=") and f[-1].isdigit()}


def run_condense_logs(spark: SparkSession, tables_dir: str, store_dir: str, first: date | str, last: date | str,
                      renew_from: date | str | None = None) -> str:
    """Condense the days from `first` to `last` that `store_dir` lacks, each log in one pass.

    Logs go on receiving rows for days that have passed: days from `renew_from` on are condensed
    again, and their folders replaced when all are complete."""
    require_new_location(tables_dir, store_dir)
    first, last = as_date(first), as_date(last)
    wanted = {first + timedelta(days=n) for n in range((last - first).days + 1)}
    for name, ts in S.LOG_TIME_COLUMNS.items():
        held = {d for d in condensed_days(store_dir, name) if renew_from is None or d < as_date(renew_from)}
        if missing := sorted(wanted - held):
            span = Window.trailing(missing[-1], (missing[-1] - missing[0]).days)
            rows = in_window(table(spark, tables_dir, name), ts, span).where(F.to_date(ts).isin(missing))
            # Tasks write one day each, several for a large one.
            condense(rows, name).hint("rebalance", S.LOG_DAY_COLUMN).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy(S.LOG_DAY_COLUMN).parquet(table_path(store_dir, name))
    return store_dir


def condensed_log(spark: SparkSession, tables_dir: str, store_dir: str, name: str) -> DataFrame:
    """Log `name` as `store_dir` has it; its columns are those of the log in `tables_dir`."""
    kept = condense(table(spark, tables_dir, name), name)
    return spark.read.schema(kept.schema).parquet(table_path(store_dir, name))
