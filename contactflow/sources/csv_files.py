"""Comma-separated exports.

Files are UTF-8 with one header line each, no index column; a NULL is an empty field and
an empty string is written quoted (""), so the two read back apart. Fields holding a comma,
a quote or a line break are quoted, quotes doubled. Leading and trailing spaces are kept
(Spark's CSV writer trims them by default). Spark names the part files; `max_rows` bounds
the rows per file, and every file starts with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# Reading: an unquoted empty field is NULL and a quoted one ("") the empty string; the NUL
# character stands in as the null marker so that Spark does not turn "" into NULL too.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}


def two_decimals(value: Column, source_scale: int = 4) -> Column:
    """A number as text with exactly two decimals, rounding half away from zero on its value
    at `source_scale` decimals (0.1667 -> '0.17'); NULL stays NULL."""
    exact = value.cast(T.DecimalType(38, source_scale))
    return F.round(exact, 2).cast(T.DecimalType(38, 2)).cast("string")


def export_csv(df: DataFrame, path: str, max_rows: int | None = None, partition_by: list[str] | None = None,
               mode: str = "overwrite") -> str:
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", str(max_rows))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
