"""Jobs that write leave their inputs alone, and the workbook reader loses nothing."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from contactflow.functions.dates import parse_sale_time
from contactflow.functions.phones import digits_only, is_valid_phone
from contactflow.plans import sales, validation
from contactflow.sources import xlsx
from contactflow.sources.files import InputOverwriteError
from contactflow.sources.workbook import read_workbooks, write_workbooks

RUN_TS = datetime(2026, 11, 25, 20)


@pytest.fixture
def tables(tmp_path, sf0001):
    folder = tmp_path / "tables"
    shutil.copytree(sf0001, folder)
    folder.chmod(0o755)
    return folder


@pytest.mark.parametrize("output", ["{}/sales_loaded.parquet", "file:{}/sales_loaded.parquet", "file://{}/sales_loaded.parquet/", "{}",
                                    "{}/../tables/mail_routes.parquet", "{}/sales_loaded.parquet/new"])
def test_jobs_refuse_to_write_over_an_input(spark, tables, tmp_path, output):
    rows = spark.read.parquet(f"{tables}/sales_loaded.parquet").count()
    with pytest.raises(InputOverwriteError):
        sales.run_sales_refresh(spark, str(tables), output.format(tables), str(tmp_path / "files"), "2026-11-25", RUN_TS)
    with pytest.raises(InputOverwriteError):
        validation.run_base_validation(spark, str(tables), str(tmp_path / "good"), output.format(tables))
    assert spark.read.parquet(f"{tables}/sales_loaded.parquet").count() == rows


def test_sale_times_accept_every_iso_form(spark):
    cells = ["2026-11-25", "2026-11-25T10:00:00", "2026-11-25 10:00:00.250", "2026-11-25 10:00", "46351.5", " "]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r.t for r in df.select("i", parse_sale_time(F.col("c")).alias("t")).orderBy("i").collect()]
    assert got == [datetime(2026, 11, 25), datetime(2026, 11, 25, 10), datetime(2026, 11, 25, 10, 0, 0, 250_000),
                   datetime(2026, 11, 25, 10), datetime(2026, 11, 25, 12), None]
    with pytest.raises(Exception, match="unreadable sale date"):
        spark.createDataFrame([("2026-13-45",)], "c string").select(parse_sale_time(F.col("c"))).collect()


def test_reader_takes_every_name_and_digit(spark, tmp_path):
    for name in ("a.xlsx", "_b.xlsx", ".c.xlsx"):
        xlsx.write_workbook(str(tmp_path / name), ["id"], iter([(name,)]))
    assert {r.id for r in read_workbooks(spark, str(tmp_path), ["id"]).collect()} == {"a.xlsx", "_b.xlsx", ".c.xlsx"}
    assert xlsx.number_text("9007199254740993") == "9007199254740993"
    assert xlsx.number_text("123456789012345678") == "123456789012345678"
    assert [xlsx.number_text(x) for x in ("3001234567.0", "3.5", "3.0E9", "x")] == ["3001234567", "3.5", "3000000000", "x"]


def test_an_export_is_read_back_by_its_list_and_a_folder_whole(spark, tmp_path):
    for rows in (50, 15):
        files = write_workbooks(spark.range(rows).select(F.col("id").cast("string")), str(tmp_path), "out", 10, ["id"])
        listed = [tuple(r) for r in files.collect()]
        assert listed == [(f"out_{i:06d}.xlsx", min(10, rows - 10 * i), 10 * i + 1, min(10 * i + 10, rows)) for i in range(-(-rows // 10))]
        assert read_workbooks(spark, str(tmp_path), ["id"], exported=True).count() == rows
    assert read_workbooks(spark, str(tmp_path), ["id"]).count() == 10 + 5 + 30


def test_workbooks_named_like_an_export_are_read(spark, tmp_path):
    write_workbooks(spark.range(15).select(F.col("id").cast("string")), str(tmp_path), "leads", 100, ["id"])
    for name in ("leads_000009.xlsx", "leads_more.xlsx"):
        xlsx.write_workbook(str(tmp_path / name), ["id"], ((str(i),) for i in range(15)))
    assert read_workbooks(spark, str(tmp_path), ["id"]).count() == 45


def test_an_empty_export_has_no_files(spark, tmp_path):
    assert write_workbooks(spark.range(0).select(F.col("id").cast("string")), str(tmp_path), "out", 10, ["id"]).collect() == []
    assert read_workbooks(spark, str(tmp_path), ["id"], exported=True).collect() == []


def test_a_phone_with_a_line_break_is_not_valid(spark):
    row = spark.createDataFrame([("3001234567", "3001234567\n")], "a string, b string").select(is_valid_phone(F.col("a")), is_valid_phone(F.col("b"))).first()
    assert tuple(row) == (True, False)


def test_quarantine_adds_up_to_the_report(spark, tables, tmp_path):
    report = validation.run_activity_log_validation(spark, str(tables), str(tmp_path / "bad")).collect()
    assert sorted(report) == sorted(validation.activity_log_validation(spark, str(tables)).collect())
    for log in validation.LOG_COLUMNS:
        bad = spark.read.parquet(str(tmp_path / "bad" / log)).select("occurrences", F.explode("checks").alias("c"))
        counted = {r.c: r.n for r in bad.groupBy("c").agg(F.sum("occurrences").alias("n")).collect()}
        assert {r.check_name: r.failed for r in report if r.log_name == log and r.failed} == counted


def test_a_float_cell_ends_with_its_zero(spark):
    row = spark.createDataFrame([("3001234567.0\n",)], "p string").select(digits_only(F.col("p")).alias("d")).first()
    assert row.d == "30012345670"
