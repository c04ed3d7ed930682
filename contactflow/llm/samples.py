"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None,
                    max_chars: int = 50_000) -> DataFrame:
    """(doc_id, text, label) of up to `rows` labelled documents, the first in the order of a
    hash of doc_id, so the choice is the same on every run. The chosen ids, at most `rows`,
    are broadcast: documents are only scanned. Rows without id or label are left out; a
    repeated id counts once, with its largest label. Texts over `max_chars` are left out too, so
    the sample has a fixed largest size."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    if where is not None:
        known = known.where(where)
    chosen = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    short = docs.select("doc_id", "text").where(F.char_length("text") <= max_chars)
    return short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.max(F.struct("text", "label")).alias("row")).select("doc_id", "row.text", "row.label")
