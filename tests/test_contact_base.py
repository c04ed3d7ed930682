import pytest

from contactflow.plans import contact_base as cb
from contactflow.plans import contact_base_sql as sql
from tests.oracle import assert_same

CASES = [
    (cb.sms_summary, sql.SMS_SUMMARY_SQL),
    (cb.ivr_summary, sql.IVR_SUMMARY_SQL),
    (cb.calls_summary, sql.CALLS_SUMMARY_SQL),
    (cb.whatsapp_summary, sql.WHATSAPP_SUMMARY_SQL),
    (cb.eligibility_refresh, sql.ELIGIBILITY_REFRESH_SQL),
    (cb.eligibility_reasons, sql.ELIGIBILITY_REASONS_SQL),
    (cb.channel_activity_refresh, sql.CHANNEL_ACTIVITY_REFRESH_SQL),
    (cb.contact_pressure_refresh, sql.CONTACT_PRESSURE_REFRESH_SQL),
    (cb.contact_base_refresh, sql.CONTACT_BASE_REFRESH_SQL),
    (cb.contact_base_refresh_summed, sql.CONTACT_BASE_REFRESH_SUMMED_SQL),
    (cb.low_pressure_targets, sql.LOW_PRESSURE_TARGETS_SQL),
    (cb.pressure_distribution, sql.PRESSURE_DISTRIBUTION_SQL),
    (cb.carrier_drift, sql.CARRIER_DRIFT_SQL),
    (cb.refresh_rerun_changes, sql.REFRESH_RERUN_CHANGES_SQL),
    (cb.base_refresh_diff, sql.BASE_REFRESH_DIFF_SQL),
    (cb.channel_overlap, sql.CHANNEL_OVERLAP_SQL),
    (cb.stale_activity_rows, sql.STALE_ACTIVITY_ROWS_SQL),
    (cb.multi_match_audit, sql.MULTI_MATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(query(spark, tables_dir), tables_dir, reference)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    from tests.oracle import duck
    tables_dir = request.getfixturevalue(folder)
    got = {r.q: r.value for r in cb.approx_pressure_quantiles(spark, tables_dir).collect()}
    _, rows = duck(tables_dir, f"WITH {sql.REFRESH_CTES} SELECT ratio_trx FROM refreshed "
                               "WHERE apto = 1 AND ratio_trx IS NOT NULL")
    values = [r[0] for r in rows]
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert v in values
        below = sum(x < v for x in values)
        at_or_below = sum(x <= v for x in values)
        assert below <= q * n + 0.01 * n
        assert at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rerun_changes_match_running_the_refresh_twice(spark, request, tmp_path, folder):
    from pyspark.sql import functions as F

    from contactflow.sources.tables import table

    tables_dir = request.getfixturevalue(folder)
    first_path = str(tmp_path / "first")
    cb.contact_base_refresh(spark, tables_dir).write.parquet(first_path)
    first = spark.read.parquet(first_path)
    second = cb.refresh(first, *[table(spark, tables_dir, n) for n in
                                 ("suppression_entries", "sms_log", "ivr_log", "call_log", "whatsapp_log")],
                        "2026-11-25", 14)
    joined = first.alias("f").join(second.alias("s"), on="phone")
    moved = joined.where(~F.col("f.apto").eqNullSafe(F.col("s.apto"))
                         | ~F.col("f.motivo_no_apto").eqNullSafe(F.col("s.motivo_no_apto")))
    want = sorted(tuple(r) for r in moved.select(
        "phone", "s.network", F.col("f.apto"), F.col("f.motivo_no_apto"), F.col("s.apto"),
        F.col("s.motivo_no_apto")).collect())
    got = sorted(tuple(r) for r in cb.refresh_rerun_changes(spark, tables_dir).collect())
    assert got == want
    # Only the carrier rule can move on a rerun; the channel columns come back unchanged.
    assert {r[5] for r in got} <= {"OPERADOR"}
    assert second.exceptAll(first).count() == sum(1 for _ in got)
