"""Streaming intake: lead workbooks as they land, and the sales mailbox as messages arrive.

Both are stateless per micro-batch and write each batch to its own folder. The lead stream
relies on each workbook arriving whole within one batch (deduplication is per workbook);
the mailbox stream continues the attachment sequence from the rows committed by earlier
batches, so numbering has no gaps or repeats across restarts.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow import settings as S
from contactflow.operators import leads as L
from contactflow.operators import mail as M
from contactflow.session import run_dir
from contactflow.sources.tables import table
from contactflow.streaming.common import (batch_log_writer, batch_path, read_batches, read_log, run_until_caught_up,
                                          stream_table, write_batch)


# ------------------------------------------------------------------ lead workbooks

def start_lead_intake(spark: SparkSession, tables_dir: str, out_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append each arriving workbook's valid phones to the lead table once."""
    schema = table(spark, tables_dir, "lead_rows").schema
    rows = stream_table(spark, tables_dir, "lead_rows", schema, max_files_per_trigger)
    lead_table = os.path.join(out_dir, "leads")
    done_files = os.path.join(out_dir, "files_done")
    done_schema = T.StructType([T.StructField("source_file", T.StringType())])

    record_done = batch_log_writer(spark, done_files, done_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Workbooks appended by earlier batches (one small row per file) are not appended again.
        done = read_log(spark, done_files, done_schema, before=batch_id).select("source_file")
        leads = L.intake(batch, as_of).join(done, on="source_file", how="left_anti").persist()
        write_batch(leads, lead_table, batch_id)
        record_done(leads.select("source_file").distinct(), batch_id)
        leads.unpersist()

    writer = (rows.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def lead_intake_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType()),
         T.StructField("slot", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in (*S.LEAD_ATTRIBUTES, "phone")]
        + [T.StructField("upload_date", T.DateType())])
    return read_batches(spark, os.path.join(out_dir, "leads"), schema).drop("batch_id")


def streaming_lead_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "streaming_lead_intake")
    run_until_caught_up(lambda: start_lead_intake(spark, tables_dir, out_dir))
    return lead_intake_result(spark, out_dir)


# ------------------------------------------------------------------ mailbox

ATTACHMENT_SCHEMA = T.StructType([
    T.StructField("campaign", T.StringType()), T.StructField("message_id", T.LongType()),
    T.StructField("attachment_no", T.IntegerType()), T.StructField("file_name", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("saved_name", T.StringType()),
    T.StructField("received_ts", T.TimestampNTZType()),
])


def start_mail_intake(spark: SparkSession, tables_dir: str, out_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Route arriving messages (in received_ts order) against the fixed routes table, keep
    workbook attachments and store each once under its campaign and sequence name."""
    schema = table(spark, tables_dir, "mail_messages").schema
    messages = stream_table(spark, tables_dir, "mail_messages", schema, max_files_per_trigger)
    routes = table(spark, tables_dir, "mail_routes")
    cells = table(spark, tables_dir, "report_cells")
    kept_root = os.path.join(out_dir, "attachments")
    store_root = os.path.join(out_dir, "stored")
    high_root = os.path.join(out_dir, "sequence_high")
    high_schema = T.StructType([T.StructField("seq", T.LongType())])

    def highest(rows: DataFrame, upto: int) -> DataFrame:
        return rows.agg(F.max("seq").alias("seq")).withColumn("batch_id", F.lit(upto).cast("long"))

    record_high = batch_log_writer(spark, high_root, high_schema, highest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The last sequence number used by earlier batches: one row per batch, not their rows.
        earlier = read_log(spark, high_root, high_schema, before=batch_id)
        offset = earlier.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        kept = M.kept_attachments(M.route(batch, routes, as_of))
        kept = kept.withColumn("seq", F.col("seq") + F.lit(offset))
        stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
        kept = kept.withColumn("saved_name", F.concat(stem, F.lit("_"), F.col("seq").cast("string"),
                                                      M.extension(F.col("file_name"))))
        kept = kept.select(*ATTACHMENT_SCHEMA.fieldNames()).persist()
        write_batch(kept, kept_root, batch_id)
        stored = (kept.select("campaign", "saved_name", "message_id", "attachment_no")
                  .join(cells, on=["message_id", "attachment_no"]))
        stored.write.mode("overwrite").partitionBy("campaign").parquet(batch_path(store_root, batch_id))
        high = kept.agg(F.coalesce(F.max("seq"), F.lit(offset)).cast("long").alias("seq"))
        record_high(high, batch_id)
        kept.unpersist()

    writer = (messages.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def mail_intake_result(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(out_dir, "attachments"), ATTACHMENT_SCHEMA)
    return rows.select("campaign", "message_id", "attachment_no", "file_name", "seq", "saved_name")


def streaming_mail_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "streaming_mail_intake")
    run_until_caught_up(lambda: start_mail_intake(spark, tables_dir, out_dir))
    return mail_intake_result(spark, out_dir)
