"""Repeated rows of a log are counted exactly, however often they occur."""

from pyspark.sql import functions as F

from contactflow.plans import validation
from contactflow.plans.activity_sql import ACTIVITY_LOG_VALIDATION_SQL
from tests.oracle import assert_same


def test_report_on_repeated_rows_matches_reference_sql(spark, odd):
    assert_same(validation.activity_log_validation(spark, odd), odd, ACTIVITY_LOG_VALIDATION_SQL)


def test_occurrences_of_distinct_rows(spark):
    # The hash leaves NULLs out, so (1, NULL) and (NULL, 1) share one and must be told apart.
    rows = [(1, None), (None, 1), (None, 1), (None, None), (None, None), (2, 3)]
    df = spark.createDataFrame(rows, "a int, b int").unionByName(spark.range(100_000).select(F.lit(7).alias("a"), F.lit(7).alias("b")))
    got = {(r.a, r.b): r.occurrences for r in validation._occurrences(df).collect()}
    assert got == {(1, None): 1, (None, 1): 2, (None, None): 2, (2, 3): 1, (7, 7): 100_000}
    assert validation._occurrences(df.limit(0)).count() == 0


def test_unrepeated_rows_are_not_shuffled(spark, sf001):
    log = validation.table(spark, sf001, "sms_log").dropDuplicates()
    path = validation.run_dir(spark, "distinct")
    log.write.parquet(path)
    plan = validation._occurrences(spark.read.parquet(path)).where("occurrences = 1")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
