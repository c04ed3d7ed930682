"""Lead workbook rows -> one validated phone per row.

A customer row offers seven phone slots. They are unpivoted into (slot, raw) rows with
`inline` (no shuffle), normalised with native expressions, and deduplicated per workbook
and phone keeping the first occurrence: the lowest slot, then the lowest sheet row.

The dedup is an aggregate, `min(struct(slot_no, source_row, ...))`, not a window: a phone
that a third of the rows share (a switchboard or household number) is reduced on the map
side before the shuffle, and no task ever holds the whole group. Blank phones are removed
before the shuffle so that '' never becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import as_date
from contactflow.functions.phones import normalize_phone

LEAD_COLUMNS = ("source_file", "source_row", "slot", *S.LEAD_ATTRIBUTES, "phone", "upload_date")


def included_files(rows: DataFrame, extension: str = S.REPORT_EXTENSION) -> DataFrame:
    """Rows of workbooks the intake reads: names ending in '.xlsx', letter case counting."""
    return rows.where(F.col("source_file").endswith(extension))


def unpivot_slots(rows: DataFrame, slots: Sequence[str] = S.LEAD_PHONE_SLOTS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, slot) with the slot's position (its priority), name and raw cell."""
    cells = F.array(*[F.struct(F.lit(i).alias("slot_no"), F.lit(s).alias("slot"), F.col(s).cast("string").alias("raw"))
                      for i, s in enumerate(slots)])
    return rows.select("source_file", "source_row", *keep, F.inline(cells))


def normalized_cells(rows: DataFrame, slots: Sequence[str] = S.LEAD_PHONE_SLOTS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Every non-NULL phone cell with its normalised phone ('' when rejected)."""
    cells = unpivot_slots(rows, slots, keep).where(F.col("raw").isNotNull())
    return cells.withColumn("phone", normalize_phone(F.col("raw")))


def keep_first(cells: DataFrame, scope: Sequence[str] = ("source_file",),
               order: Sequence[str] = ("slot_no", "source_row"), carry: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, phone): the occurrence that is first by `order`."""
    keys = [*scope, "phone"]
    rest = [c for c in cells.columns if c not in keys and c not in order]
    if carry:
        rest = [c for c in rest if c in carry]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    return cells.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]])


def intake(rows: DataFrame, as_of: date | str, slots: Sequence[str] = S.LEAD_PHONE_SLOTS,
           attributes: Sequence[str] = S.LEAD_ATTRIBUTES) -> DataFrame:
    """Lead rows -> one row per valid phone per workbook, stamped with the load date."""
    cells = normalized_cells(included_files(rows), slots, keep=attributes).where(F.col("phone") != "")
    first = keep_first(cells)
    return first.select("source_file", "source_row", "slot", *attributes, "phone",
                        F.lit(as_date(as_of)).alias("upload_date"))


def valid_row_phones(rows: DataFrame) -> DataFrame:
    """(source_file, source_row, phone) for every valid phone cell, once per row."""
    cells = normalized_cells(rows).where(F.col("phone") != "")
    return cells.select("source_file", "source_row", "phone").distinct()
