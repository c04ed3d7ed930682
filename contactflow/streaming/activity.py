"""Streaming activity jobs: running per-phone channel totals, daily WhatsApp status counts
and per-day pressure alerts.

No watermark is set: every row counts however late it arrives, so aggregation state holds
one entry per key (per phone, or per day and status and sender) and lives in the
checkpoint's state store (RocksDB by default here). Each micro-batch's updated keys are
appended to a changelog that is folded to the latest row per key every epoch of batches;
the current result is the last row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.operators.logs import LOGS, log_attempts
from contactflow.session import run_dir
from contactflow.sources.tables import table
from contactflow.streaming.common import (batch_log_writer, changelog_writer, read_latest, read_log,
                                          run_until_caught_up, stream_table, use_rocksdb_state)

TOTALS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("attempts", T.LongType()), T.StructField("contacts", T.LongType()),
    T.StructField("last_ts", T.TimestampNTZType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("MES_SMS_STATUS", T.StringType()),
    T.StructField("MES_FROM", T.StringType()), T.StructField("messages", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("phone", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("attempts", T.LongType()),
])

ALERT_LIMIT = 50
# Files of each log that one micro-batch takes, so a first run works through a backlog in steps.
MAX_FILES = 1000


def _attempt_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    out = None
    for source, (name, *_rest) in LOGS.items():
        schema = table(spark, tables_dir, name).schema
        part = log_attempts(stream_table(spark, tables_dir, name, schema, max_files), source)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ running channel totals

def start_channel_totals(spark: SparkSession, tables_dir: str, out_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = MAX_FILES):
    """Per (source, phone): attempt and contact sums and the latest time, as rows arrive."""
    use_rocksdb_state(spark)
    totals = (_attempt_stream(spark, tables_dir, max_files_per_trigger).where(F.col("phone").isNotNull())
              .groupBy("source", "phone")
              .agg(F.sum("attempts").alias("attempts"), F.sum("contacts").alias("contacts"),
                   F.max("ts").alias("last_ts")))
    changelog = os.path.join(out_dir, "changelog")
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(spark, changelog, TOTALS_SCHEMA, ["source", "phone"], keep_old=False))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def channel_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(out_dir, "changelog"), TOTALS_SCHEMA, ["source", "phone"])


def streaming_channel_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "streaming_channel_totals")
    run_until_caught_up(lambda: start_channel_totals(spark, tables_dir, out_dir))
    return channel_totals_result(spark, out_dir)


# ------------------------------------------------------------------ WhatsApp status per day

def start_whatsapp_status(spark: SparkSession, tables_dir: str, out_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = MAX_FILES):
    """Messages per (day, status, sender); distinct senders are counted when reading."""
    use_rocksdb_state(spark)
    schema = table(spark, tables_dir, "whatsapp_log").schema
    msgs = stream_table(spark, tables_dir, "whatsapp_log", schema, max_files_per_trigger).where(
        F.col("MES_CREATION_DATE").isNotNull())
    counts = msgs.groupBy(F.to_date("MES_CREATION_DATE").alias("day"), "MES_SMS_STATUS", "MES_FROM").agg(
        F.count(F.lit(1)).alias("messages"))
    changelog = os.path.join(out_dir, "changelog")
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(spark, changelog, STATUS_SCHEMA, ["day", "MES_SMS_STATUS", "MES_FROM"],
                                             keep_old=False))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def whatsapp_status_result(spark: SparkSession, out_dir: str) -> DataFrame:
    per_sender = read_latest(spark, os.path.join(out_dir, "changelog"), STATUS_SCHEMA,
                             ["day", "MES_SMS_STATUS", "MES_FROM"])
    return per_sender.groupBy("day", "MES_SMS_STATUS").agg(F.sum("messages").alias("messages"),
                                                           F.count("MES_FROM").alias("senders"))


def streaming_whatsapp_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "streaming_whatsapp_status")
    run_until_caught_up(lambda: start_whatsapp_status(spark, tables_dir, out_dir))
    return whatsapp_status_result(spark, out_dir)


# ------------------------------------------------------------------ pressure alerts

def by_day(rows: DataFrame, upto: int) -> DataFrame:
    """Every alert, ordered so that a file holds few days and a reader of some days skips the rest."""
    return rows.repartitionByRange("day", "phone").sortWithinPartitions("day", "phone")


def _alert_batch(spark: SparkSession, out_dir: str, limit: int):
    changelog = changelog_writer(spark, os.path.join(out_dir, "changelog"), DAILY_SCHEMA, ["phone", "day"],
                                 keep_old=False)
    alerts = os.path.join(out_dir, "alerts")
    record_alerts = batch_log_writer(spark, alerts, DAILY_SCHEMA, by_day, keep_old=False)

    def handle(df: DataFrame, batch_id: int) -> None:
        # Two writes read the batch's updated keys: kept once so the micro-batch's
        # aggregation is not computed twice.
        df = df.persist()
        changelog(df, batch_id)
        # Alerts raised by earlier batches only, so a replayed batch makes the same decision.
        # Only the days of the batch's own alerts are read (a few calendar days).
        over = df.where(F.col("attempts") > limit)
        days = [row.day for row in over.select("day").distinct().collect()]
        raised = (read_log(spark, alerts, DAILY_SCHEMA, before=batch_id).where(F.col("day").isin(days))
                  .select("phone", "day"))
        new = over.join(raised, on=["phone", "day"], how="left_anti")
        record_alerts(new.select("phone", "day", "attempts"), batch_id)
        df.unpersist()

    return handle


def start_pressure_alerts(spark: SparkSession, tables_dir: str, out_dir: str, limit: int = ALERT_LIMIT,
                          available_now: bool = True, max_files_per_trigger: int | None = MAX_FILES):
    """Per (phone, day) attempt sums over SMS, IVR and calls; a key crossing `limit` raises
    one alert, recorded once in the alerts table."""
    use_rocksdb_state(spark)
    daily = (_attempt_stream(spark, tables_dir, max_files_per_trigger).where(F.col("phone").isNotNull() & F.col("ts").isNotNull())
             .groupBy("phone", F.to_date("ts").alias("day")).agg(F.sum("attempts").alias("attempts")))
    writer = (daily.writeStream.outputMode("update").foreachBatch(_alert_batch(spark, out_dir, limit))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pressure_alerts_result(spark: SparkSession, out_dir: str, limit: int = ALERT_LIMIT) -> DataFrame:
    """Current attempts of every (phone, day) above the limit."""
    latest = read_latest(spark, os.path.join(out_dir, "changelog"), DAILY_SCHEMA, ["phone", "day"])
    return latest.where(F.col("attempts") > limit)


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts as raised, one per (phone, day), with the attempts at the time and the batch."""
    return read_log(spark, os.path.join(out_dir, "alerts"), DAILY_SCHEMA)


def streaming_pressure_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "streaming_pressure_alerts")
    run_until_caught_up(lambda: start_pressure_alerts(spark, tables_dir, out_dir))
    return pressure_alerts_result(spark, out_dir)
