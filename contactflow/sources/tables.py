"""Named Parquet tables in a folder.

Each job reads its inputs through `table`, so column pruning and filter pushdown reach
the Parquet scan: callers select and filter on the returned DataFrame lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import settings as S


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write a result to a new location; refuses to overwrite unless asked."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_log_by_day(log: DataFrame, path: str, ts_col: str, mode: str = "errorifexists") -> str:
    """Store an activity log one folder per calendar day of `ts_col` (partition column
    `log_day`; rows without a time go to the null partition). The trailing-window jobs then
    read only the folders of the window's days. No shuffle: each task writes its own rows,
    sorted by day, so a day holding a large share of the log is spread over many files."""
    dated = log.withColumn(S.LOG_DAY_COLUMN, F.to_date(F.col(ts_col)))
    dated.write.mode(mode).partitionBy(S.LOG_DAY_COLUMN).parquet(path)
    return path
