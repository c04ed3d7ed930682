"""The writing jobs end to end: new locations, reruns, failures that leave targets alone."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.plans import contact_base, sales
from contactflow.sources import xlsx
from contactflow.sources.tables import table
from contactflow.sources.workbook import read_workbooks


def test_contact_base_refresh_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "base_v2")
    contact_base.run_contact_base_refresh(spark, sf0001, out, "2026-11-25", 14)
    first = spark.read.parquet(out)
    assert first.count() == table(spark, sf0001, "contact_base").count()
    again = str(tmp_path / "base_v2_rerun")
    contact_base.run_contact_base_refresh(spark, sf0001, again, "2026-11-25", 14)
    second = spark.read.parquet(again)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    with pytest.raises(ValueError):
        contact_base.run_contact_base_refresh(spark, sf0001, sf0001, "2026-11-25", 14)


def _write_lead_folder(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, rows in files.items():
        xlsx.write_workbook(os.path.join(folder, name), list(S.LEAD_HEADERS),
                            [[r.get(h) for h in S.LEAD_HEADERS] for r in rows])


def test_missing_header_fails(spark, tmp_path):
    folder = str(tmp_path / "bad")
    os.makedirs(folder)
    xlsx.write_workbook(os.path.join(folder, "x.xlsx"), ["telenum"], [["3001234567"]])
    with pytest.raises(Exception, match="missing headers"):
        read_workbooks(spark, folder, S.LEAD_HEADERS).collect()


def test_sales_refresh_job(spark, sf001, tmp_path):
    out, atts = str(tmp_path / "sales"), str(tmp_path / "atts")
    result = sales.run_sales_refresh(spark, sf001, out, atts, "2026-11-25", dt.datetime(2026, 11, 25, 20))
    assert result["count_days"] == 24
    assert spark.read.parquet(out).count() == sales.sales_refresh(spark, sf001).count()
    assert spark.read.parquet(atts).select("campaign").distinct().count() >= 1


def test_bad_sale_date_raises_and_writes_nothing(spark, sf001, tmp_path):
    cells = table(spark, sf001, "report_cells")
    picked = sales.attachment_intake(spark, sf001).select("message_id", "attachment_no")
    first_data = (cells.where(F.col("row_no") == 2).join(picked, ["message_id", "attachment_no"], "left_semi")
                  .select("message_id", "attachment_no").limit(1).first())
    # A made-up unreadable date in one report row.
    broken = cells.withColumn("cells", F.when(
        (F.col("message_id") == first_data.message_id) & (F.col("attachment_no") == first_data.attachment_no)
        & (F.col("row_no") == 2), F.array_insert(F.slice("cells", 2, 100), 1, F.lit("soon"))).otherwise(F.col("cells")))
    tables = str(tmp_path / "tables")
    for n in ("mail_messages", "mail_routes", "sales_loaded"):
        table(spark, sf001, n).write.parquet(os.path.join(tables, f"{n}.parquet"))
    broken.write.parquet(os.path.join(tables, "report_cells.parquet"))
    out = str(tmp_path / "sales")
    with pytest.raises(Exception, match="unreadable sale date"):
        sales.run_sales_refresh(spark, tables, out, str(tmp_path / "atts"), "2026-11-25", dt.datetime(2026, 11, 25, 20))
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_sales_upsert_and_reload_jobs(spark, sf001, tmp_path):
    run_ts = dt.datetime(2026, 11, 25, 20)
    merged = sales.run_sales_upsert(spark, sf001, str(tmp_path / "merged"), "2026-11-25", run_ts)
    got = spark.read.parquet(merged)
    want = sales.sales_upsert(spark, sf001, "2026-11-25", run_ts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        sales.run_sales_upsert(spark, sf001, os.path.join(sf001, "sales_loaded.parquet"), "2026-11-25", run_ts)
    # The reload replaces whatever the target held.
    target = str(tmp_path / "target")
    table(spark, sf001, "sales_loaded").write.parquet(target)
    sales.run_sales_reload(spark, sf001, target, "2026-11-25", run_ts)
    reloaded = spark.read.parquet(target)
    want = sales.sales_reload(spark, sf001, "2026-11-25", run_ts)
    assert reloaded.exceptAll(want).count() == 0 and want.exceptAll(reloaded).count() == 0
