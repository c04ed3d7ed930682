"""Logs condensed by day stand in for the raw logs in every trailing window."""

import glob
import os

import pytest

from contactflow.functions.dates import Window
from contactflow.operators import activity as A
from contactflow.sources.daily import condensed_days, condensed_log, run_condense_logs
from contactflow.sources.tables import table

SUMMARIES = {"sms_log": [A.sms_summary], "ivr_log": [A.ivr_summary], "call_log": [A.calls_summary, A.calls_by_platform],
             "whatsapp_log": [A.whatsapp_summary]}
HAS_ROWS = [f"_has_{p}" for p in ("inb", "out", "blaster")]  # row counts, of which only "any" matters


def rows(df):
    names = [c for c in df.columns if c not in HAS_ROWS]
    return sorted(map(str, df.select(*names).collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_window_has_the_same_summaries(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    store = run_condense_logs(spark, tables_dir, str(tmp_path / "days"), "2026-11-08", "2026-11-25")
    for name, summaries in SUMMARIES.items():
        log, days = table(spark, tables_dir, name), condensed_log(spark, tables_dir, store, name)
        assert set(log.columns) <= set(days.columns) and days.count() <= log.count()
        for as_of, length in (("2026-11-25", 14), ("2026-11-20", 6), ("2026-11-09", 0)):
            window = Window.trailing(as_of, length)
            for summary in summaries:
                assert rows(summary(days, window)) == rows(summary(log, window)), (name, as_of)


def test_a_day_is_condensed_once_unless_renewed(spark, sf0001, tmp_path):
    def written(day):
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{store}/*.parquet/log_day={day}/*.parquet")}

    store = str(tmp_path / "days")
    run_condense_logs(spark, sf0001, store, "2026-11-10", "2026-11-12")
    before = written("2026-11-11")
    run_condense_logs(spark, sf0001, store, "2026-11-10", "2026-11-14")
    assert before and written("2026-11-11") == before and len(condensed_days(store, "call_log")) == 5
    run_condense_logs(spark, sf0001, store, "2026-11-10", "2026-11-14", renew_from="2026-11-11")
    assert written("2026-11-11").keys().isdisjoint(before) and len(condensed_days(store, "call_log")) == 5
