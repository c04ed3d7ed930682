"""Exports of the contact base and the lead result: plain and chunked CSV, the dialler list
and lead workbooks. Each query writes its files below the session's shared folder and
returns the files read back, so the result proves the round trip."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from contactflow import settings as S
from contactflow.operators.leads import LEAD_COLUMNS
from contactflow.operators.sequence import number_rows
from contactflow.plans.contact_base import refreshed_base
from contactflow.plans.leads import lead_intake
from contactflow.session import run_dir
from contactflow.sources.csv_files import export_csv, read_csv, two_decimals
from contactflow.sources.tables import table
from contactflow.sources.workbook import read_workbooks, write_workbooks

DIALLER_ROWS_PER_FILE = 10_000


def csv_export(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """phone, network, apto and ratio_trx of every base row as CSV files, read back typed."""
    dest = dest or run_dir(spark, "csv_export")
    df = table(spark, tables_dir, "contact_base").select("phone", "network", "apto", "ratio_trx")
    export_csv(df, dest)
    return read_csv(spark, dest, df.schema)


def csv_export_chunked(spark: SparkSession, tables_dir: str, dest: str | None = None,
                       rows_per_file: int = 10_000) -> DataFrame:
    """phone, network and ratio_trx (two decimals) in files of at most `rows_per_file` rows."""
    dest = dest or run_dir(spark, "csv_export_chunked")
    df = table(spark, tables_dir, "contact_base").select("phone", "network",
                                                          two_decimals(F.col("ratio_trx")).alias("ratio_trx"))
    export_csv(df, dest, max_rows=rows_per_file)
    return read_csv(spark, dest, "phone string, network string, ratio_trx string")


def dialler_list(refreshed: DataFrame) -> DataFrame:
    """Eligible phones numbered from 1 by ratio_trx (NULL last), then phone."""
    eligible = refreshed.where(F.col("apto") == 1).select("phone", "network", "ratio_trx", "date_last_trx")
    return number_rows(eligible, [F.col("ratio_trx").asc_nulls_last(), F.col("phone").asc()], "position")


def export_dialler_list(listed: DataFrame, dest: str, rows_per_file: int = DIALLER_ROWS_PER_FILE) -> str:
    """Write consecutive positions in files of at most `rows_per_file` rows, one file per
    block (folder `block=<n>`), header phone,network,ratio_trx,date_last_trx."""
    block = F.floor((F.col("position") - 1) / rows_per_file).cast("long")
    out = (listed.withColumn("block", block)
           .repartition("block").sortWithinPartitions("block", "position")
           .select("block", "position", "phone", "network", two_decimals(F.col("ratio_trx")).alias("ratio_trx"),
                   F.date_format("date_last_trx", "yyyy-MM-dd HH:mm:ss").alias("date_last_trx")))
    export_csv(out.drop("position"), dest, max_rows=rows_per_file, partition_by=["block"])
    return dest


def read_dialler_list(spark: SparkSession, dest: str, rows_per_file: int = DIALLER_ROWS_PER_FILE) -> DataFrame:
    """The exported files with each row's position: its block's first position plus its line
    order in the block's file (a window over at most `rows_per_file` rows)."""
    raw = read_csv(spark, dest, "phone string, network string, ratio_trx string, date_last_trx string, block long")
    ordered = raw.withColumn("_line", F.monotonically_increasing_id())
    w = W.partitionBy("block").orderBy("_line")
    position = F.col("block") * rows_per_file + F.row_number().over(w)
    return ordered.select(position.cast("bigint").alias("position"), "phone", "network", "ratio_trx", "date_last_trx")


def dialer_list_export(spark: SparkSession, tables_dir: str, dest: str | None = None,
                       as_of: date | str = S.SAMPLE_AS_OF, days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The refreshed base's eligible phones, lowest pressure first, as dialler CSV files."""
    dest = dest or run_dir(spark, "dialer_list_export")
    export_dialler_list(dialler_list(refreshed_base(spark, tables_dir, as_of, days)), dest)
    return read_dialler_list(spark, dest)


def workbook_export(spark: SparkSession, tables_dir: str, dest: str | None = None,
                    rows_per_file: int = 100_000) -> DataFrame:
    """Lead intake rows written as workbooks of at most `rows_per_file` rows, read back with
    the lead schema (the list of files is saved beside them)."""
    dest = dest or run_dir(spark, "workbook_export")
    leads = lead_intake(spark, tables_dir)
    write_workbooks(leads, dest, "leads", rows_per_file, order_by=["source_file", "phone"])
    back = read_workbooks(spark, dest, list(LEAD_COLUMNS), file_column=None, row_column=None, exported=True)
    types = {f.name: f.dataType for f in leads.schema.fields}
    return back.select(*[F.col(c).cast(types[c]).alias(c) if not isinstance(types[c], T.StringType) else F.col(c)
                         for c in LEAD_COLUMNS])
