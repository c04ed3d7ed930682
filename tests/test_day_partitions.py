"""Activity logs stored one folder per day give the same results, reading fewer folders."""

import os

import pytest

from contactflow import settings as S
from contactflow.plans import contact_base
from contactflow.sources.tables import table, write_log_by_day
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def by_day(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by_day"))
    for name in os.listdir(sf001):
        stem = name[:-len(".parquet")]
        if stem in S.LOG_TIME_COLUMNS:
            write_log_by_day(table(spark, sf001, stem), os.path.join(folder, name), S.LOG_TIME_COLUMNS[stem])
        else:
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    return folder


def _sorted_rows(df):
    cols, rows = rows_of(df)
    return cols, sorted(rows, key=repr)


@pytest.mark.parametrize("query", [contact_base.contact_base_refresh,
                                   contact_base.stale_activity_rows])
def test_same_result_on_day_folders(spark, sf001, by_day, query):
    assert _sorted_rows(query(spark, by_day)) == _sorted_rows(query(spark, sf001))


def test_window_prunes_day_folders(spark, by_day):
    plan = contact_base.contact_base_refresh(spark, by_day)._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull({S.LOG_DAY_COLUMN}" in plan
    assert plan.count(f"{S.LOG_DAY_COLUMN}#") > 0


def test_streams_read_day_folders(spark, sf001, by_day, tmp_path):
    from contactflow.streaming import activity as stream
    from contactflow.streaming.streaming_sql import CHANNEL_TOTALS_SQL
    from tests.oracle import assert_same

    assert_same(stream.streaming_channel_totals(spark, by_day, str(tmp_path / "totals")), sf001, CHANNEL_TOTALS_SQL)
