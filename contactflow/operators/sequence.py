"""Consecutive numbering of rows in a global order, without funnelling rows into one task.

The rows are range-partitioned on the order and sorted within each partition; a
monotonically increasing id then encodes (partition, position in partition). Counting rows
per partition gives one small row per partition (at most the partition count, a bound
that does not grow with the data), whose running sums are each partition's offset. The
offsets are broadcast back, so every task numbers its own rows.

The order must be unique (add tie-breaking columns) so that the numbering is the same on
every run. The numbered rows are checkpointed (a reliable checkpoint in the shared folder),
so a lost executor does not renumber rows that were already counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_SHIFT = 33  # monotonically_increasing_id = (partition index << 33) + row index in partition


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "seq", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    # Checkpointed once to the shared folder: the per-partition counts and the numbering
    # then read the same rows without running the input plan twice.
    from contactflow.session import shared_dir

    shared_dir(spark)
    ided = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True).withColumns({
        "_pid": F.shiftright(F.col("_mid"), _SHIFT),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _SHIFT) - 1)),
    })
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1))).alias("_off"))
    numbered = ided.join(F.broadcast(offsets), on="_pid", how="left")
    seq = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + F.lit(start)
    return numbered.withColumn(name, seq.cast("bigint")).drop("_mid", "_pid", "_pos", "_off")
