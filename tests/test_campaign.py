"""Jobs that join leads, sales and contact activity."""

import os

import duckdb
import pytest

from contactflow.plans import campaign, contact_base, leads_sql
from contactflow.plans import campaign_sql as sql
from contactflow.plans.contact_base_sql import CONTACT_BASE_REFRESH_SQL
from tests.oracle import TABLES, assert_same


def tables_with(tables_dir, folder, replaced):
    """A folder of the same tables, with those named in `replaced` rewritten by their SQL."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    folder.mkdir()
    for name in TABLES:
        if name in replaced:
            con.execute(f"COPY ({replaced[name]}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
        else:
            os.symlink(f"{tables_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_sales_and_contacts_of_one_busy_number(spark, sf0001, tmp_path):
    # A made-up switchboard: every sale and every text message has the same number.
    busy = tables_with(sf0001, tmp_path / "busy", {
        "purchase_phones": "SELECT * REPLACE ('3001234567' AS phone) FROM purchase_phones",
        "sms_log": "SELECT * REPLACE ('3001234567' AS phone) FROM sms_log"})
    assert_same(campaign.sale_attribution(spark, busy), busy, sql.SALE_ATTRIBUTION_SQL)


@pytest.fixture
def day_tables(tmp_path, sf0001):
    sold = f"SELECT list_name, phone FROM suppression_entries UNION ALL SELECT list_name, phone FROM ({sql.SOLD_PHONE_LISTS_SQL})"
    return tables_with(sf0001, tmp_path / "day", {"contact_base": leads_sql.LEAD_BASE_MERGE_SQL, "suppression_entries": sold})


def test_daily_run_refreshes_the_merged_base_without_sold_phones(spark, sf0001, day_tables):
    assert_same(campaign.daily_campaign_run(spark, sf0001), day_tables, CONTACT_BASE_REFRESH_SQL)


def test_daily_job_writes_the_same_tables_when_run_again(spark, sf0001, day_tables, tmp_path):
    args = (spark, sf0001, str(tmp_path / "leads"), str(tmp_path / "out"), "2026-11-25", campaign.S.SAMPLE_RUN_TS, 14)
    first = campaign.run_daily_campaign(*args)
    lead_rows = sorted(map(str, spark.read.parquet(first["leads"]).collect()))
    again = campaign.run_daily_campaign(*args)
    assert sorted(map(str, spark.read.parquet(again["leads"]).collect())) == lead_rows
    assert_same(spark.read.parquet(again["contact_base"]), day_tables, CONTACT_BASE_REFRESH_SQL)
    eligible = spark.read.parquet(again["contact_base"]).where("apto = 1").count()
    assert campaign.exports.read_dialler_list(spark, again["dialler"]).count() == eligible


def test_backfill_chains_the_refreshes_and_resumes(spark, sf0001, tmp_path):
    def sql_for(day):
        return (CONTACT_BASE_REFRESH_SQL.replace("2026-11-11 00:00:00", f"2026-11-{day - 14} 00:00:00")
                .replace("2026-11-26 00:00:00", f"2026-11-{day + 1} 00:00:00"))

    second = tables_with(sf0001, tmp_path / "second", {"contact_base": sql_for(24)})
    run = (spark, sf0001, str(tmp_path / "bases"))
    done = contact_base.run_contact_base_backfill(*run, "2026-11-24", "2026-11-24", 14)
    stamp = os.stat(f"{done}/_SUCCESS").st_mtime_ns
    last = contact_base.run_contact_base_backfill(*run, "2026-11-24", "2026-11-25", 14)
    assert os.stat(f"{done}/_SUCCESS").st_mtime_ns == stamp
    assert_same(spark.read.parquet(last), second, sql_for(25))
