import glob
import os

import pytest
from pyspark.sql import functions as F

from contactflow.plans import exports
from contactflow.plans import exports_sql as sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_export_round_trip(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    back = exports.csv_export(spark, tables_dir, str(tmp_path / "out"))
    assert_same(back, tables_dir, sql.CSV_EXPORT_SQL)


def test_csv_export_keeps_odd_text(spark, tmp_path):
    # Made-up values that stress quoting: commas, quotes, line breaks, spaces, empty text.
    rows = [("3001", 'a,b', 1, 0.5), ("3002", 'say "hi"', 0, None), ("3003", "two\nlines", 1, 1e-4),
            ("3004", "  padded  ", 1, 2.0), ("3005", "", 0, 0.0), ("3006", None, 1, None)]
    df = spark.createDataFrame(rows, "phone string, network string, apto int, ratio_trx double")
    from contactflow.sources.csv_files import export_csv, read_csv
    dest = str(tmp_path / "odd")
    export_csv(df, dest)
    assert sorted(read_csv(spark, dest, df.schema).collect()) == sorted(df.collect())


def test_csv_export_chunked(spark, sf001, tmp_path):
    dest = str(tmp_path / "chunks")
    back = exports.csv_export_chunked(spark, sf001, dest, rows_per_file=1000)
    files = glob.glob(os.path.join(dest, "*.csv"))
    assert len(files) >= 4
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "phone,network,ratio_trx"
        assert len(lines) - 1 <= 1000
    assert_same(back, sf001, sql.CSV_EXPORT_CHUNKED_SQL)
    assert back.where(F.col("ratio_trx") == "null").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dialer_list_export(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    dest = str(tmp_path / "dialler")
    back = exports.dialer_list_export(spark, tables_dir, dest)
    assert_same(back, tables_dir, sql.DIALER_LIST_EXPORT_SQL)
    for f in glob.glob(os.path.join(dest, "block=*", "*.csv")):
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "phone,network,ratio_trx,date_last_trx"
        assert len(lines) - 1 <= 10_000


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_workbook_export_round_trip(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    dest = str(tmp_path / "books")
    back = exports.workbook_export(spark, tables_dir, dest, rows_per_file=400)
    assert_same(back, tables_dir, sql.WORKBOOK_EXPORT_SQL)
    books = sorted(glob.glob(os.path.join(dest, "*.xlsx")))
    assert len(books) >= 3
    assert os.path.isfile(os.path.join(dest, "_export.json"))
