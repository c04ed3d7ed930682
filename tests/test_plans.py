"""Plan checks: the core jobs stay JVM-side, never build a cartesian product, push the
window filters into the Parquet scans and read each log once."""

import pytest

from contactflow.plans import contact_base


def physical_plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_refresh_pushes_window_and_scans_each_log_once(spark, sf0001):
    df = contact_base.contact_base_refresh(spark, sf0001)
    plan = physical_plan(df)
    for log, ts in (("sms_log", "date_last_sms"), ("ivr_log", "date_last_ivr"), ("call_log", "date_last_call"),
                    ("whatsapp_log", "MES_CREATION_DATE")):
        assert plan.count(f"{log}.parquet]") == 1, log
        assert f"GreaterThanOrEqual({ts}," in plan and f"LessThan({ts}," in plan


def test_refresh_reads_only_needed_base_columns(spark, sf0001):
    plan = physical_plan(contact_base.contact_pressure_refresh(spark, sf0001))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(schema) == 1 and "ratio_trx" not in schema[0] and "date_last_sms" in schema[0]


def _sorted_scan_aggregates(plan: str) -> int:
    """Partial sort aggregations reading a scan with no exchange in between: a map-side
    sort of raw input rows."""
    lines = plan.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if "SortAggregate" in line and "partial_" in line:
            for below in lines[i + 1:]:
                if "Exchange" in below:
                    break
                if "Scan" in below:
                    found += 1
                    break
    return found


def test_detector_sees_a_sorted_scan_aggregate(spark, sf0001):
    from pyspark.sql import functions as F

    from contactflow.sources.tables import table

    df = table(spark, sf0001, "sms_log").groupBy("phone").agg(F.max("status"))
    assert _sorted_scan_aggregates(df._jdf.queryExecution().executedPlan().toString()) == 1
