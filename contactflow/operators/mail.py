"""Sales mailbox: route the run date's messages to campaigns by sender and pick the
workbook attachments to keep, named with one running sequence number.

Routes are a handful of rows (one per campaign); the join to messages is left to adaptive
execution, which broadcasts the routes after measuring them and falls back to a shuffle
join otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import day_bounds
from contactflow.operators.sequence import number_rows


def route_addresses(routes: DataFrame) -> DataFrame:
    """(campaign, address): each `;`-joined sender list split, trimmed, lower-cased, without
    empty parts or repeats."""
    parts = routes.select("campaign", F.explode(F.split(F.col("senders"), ";")).alias("part"))
    return (parts.select("campaign", F.lower(F.trim(F.col("part"))).alias("address"))
            .where(F.col("address") != "").distinct())


def messages_on(messages: DataFrame, as_of: date | str) -> DataFrame:
    """Messages received on the run date (a range predicate, pushed to the scan)."""
    return messages.where(day_bounds(as_of).contains(F.col("received_ts")))


def route(messages: DataFrame, routes: DataFrame, as_of: date | str) -> DataFrame:
    """One row per (message, campaign) whose sender list holds the sender, ignoring case."""
    today = messages_on(messages, as_of)
    addresses = route_addresses(routes)
    return (today.join(addresses, F.lower(today["sender"]) == addresses["address"], "inner")
            .select("message_id", "campaign", "sender", "received_ts", "attachments"))


def extension(name: F.Column) -> F.Column:
    """The file name from its last '.', or '' when it has none."""
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def kept_attachments(routed: DataFrame, keep_extension: str = S.REPORT_EXTENSION) -> DataFrame:
    """Workbook attachments (extension compared ignoring case) of routed messages, numbered
    from 1 in the order (received_ts, message_id, campaign, attachment_no), with saved names
    '{name before the last dot}_{seq}{extension}'."""
    atts = routed.select("campaign", "message_id", "received_ts",
                         F.posexplode("attachments").alias("pos", "att"))
    atts = atts.select("campaign", "message_id", "received_ts", (F.col("pos") + 1).cast("int").alias("attachment_no"),
                       F.col("att.file_name").alias("file_name"))
    ext = extension(F.col("file_name"))
    kept = atts.where(F.lower(ext) == keep_extension.lower())
    numbered = number_rows(kept, ["received_ts", "message_id", "campaign", "attachment_no"], "seq")
    stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    return numbered.select(
        "campaign", "message_id", "attachment_no", "file_name", "seq",
        F.concat(stem, F.lit("_"), F.col("seq").cast("string"), extension(F.col("file_name"))).alias("saved_name"),
        "received_ts")


def store_attachments(kept: DataFrame, contents: DataFrame, dest: str,
                      keys: tuple[str, ...] = ("message_id", "attachment_no")) -> str:
    """Store each kept attachment's content under its campaign and saved name.

    `contents` holds the attachment body by (message_id, attachment_no): raw bytes in a
    `content` column, or decoded sheet rows. The store is a Parquet folder partitioned by
    campaign, so a rerun overwrites it with the same files."""
    stored = kept.select("campaign", "saved_name", *keys).join(contents, on=list(keys), how="inner")
    stored.write.mode("overwrite").partitionBy("campaign").parquet(dest)
    return dest
