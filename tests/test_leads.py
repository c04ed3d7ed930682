import pytest
from contactflow.plans import leads_sql as sql


def test_normalize_examples(spark):
    from pyspark.sql import functions as F

    from contactflow.functions.phones import normalize_phone
    cases = [("(300) 123-4567", "3001234567"), ("601 234 5678", "6012345678"), ("+57 3001234567", ""),
             ("3001234567.0", "3001234567"), ("300123456.0", ""), ("2345678", ""), ("cel. 3001234567", "3001234567"),
             ("N/A", ""), ("0", ""), ("", "")]
    df = spark.createDataFrame(cases, "raw string, expected string")
    got = df.select(normalize_phone(F.col("raw")).alias("p"), "expected").collect()
    assert all(r.p == r.expected for r in got), got
    again = df.select(normalize_phone(normalize_phone(F.col("raw"))).alias("p"), "expected").collect()
    assert all(r.p == r.expected for r in again)
