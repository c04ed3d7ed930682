"""Worked cases for the refresh rules, on small made-up rows (phones and carriers invented)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.dates import Window
from contactflow.operators import activity as A
from contactflow.operators.eligibility import apply_rules, list_lookup
from contactflow.operators.pressure import recompute_pressure
from contactflow.plans.contact_base import refresh
from contactflow.sources.tables import table

ALLOWED = "Otros Operadores"
AS_OF = dt.date(2024, 1, 25)
WINDOW = Window.trailing(AS_OF, 14)


@pytest.fixture(scope="module")
def base_schema(spark, sf0001):
    return table(spark, sf0001, "contact_base").schema


def make_base(spark, schema, rows):
    """Base rows from partial dicts; counters default to 0, apto to 1, the rest to NULL."""
    full = []
    for r in rows:
        row = {}
        for f in schema.fields:
            if f.name in r:
                row[f.name] = r[f.name]
            elif f.name == "apto":
                row[f.name] = 1
            elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
                row[f.name] = 0
            elif isinstance(f.dataType, T.DoubleType):
                row[f.name] = 0.0
            else:
                row[f.name] = None
        full.append(row)
    return spark.createDataFrame(full, schema)


def entries(spark, rows):
    return spark.createDataFrame(rows, "list_name string, phone string")


def by_phone(df):
    return {r.phone: r for r in df.collect()}


def test_rule_order(spark, base_schema):
    base = make_base(spark, base_schema, [
        {"phone": "3000000001", "network": ALLOWED},
        {"phone": "3000000002", "network": ALLOWED, "apto": 0, "motivo_no_apto": "PREVIO"},
        {"phone": "3000000003", "network": "Carrier X"},
        {"phone": "3000000004", "network": None},
        {"phone": "6012345678", "network": ALLOWED},
        {"phone": "+573001234567", "network": ALLOWED},
    ])
    lists = entries(spark, [("ventas_port", "3000000001"), ("blacklist", "3000000001"), ("pospago", "3000000001"),
                            ("ventas_mig", "3000000002"), ("ventas_hog", "3000000002"),
                            ("pospago", "3000000003"), ("blacklist", None), ("blacklist", "3000000004 ")])
    out = by_phone(apply_rules(base, list_lookup(lists)))
    sold = out["3000000001"]
    assert (sold.apto, sold.motivo_no_apto, sold.exclusion_ventas, sold.exclusion_blacklist,
            sold.exclusion_pospago) == (0, "VENTA", 1, 0, 0)
    assert (out["3000000002"].motivo_no_apto, out["3000000002"].apto) == ("VENTA", 0)
    post = out["3000000003"]
    assert (post.exclusion_pospago, post.apto, post.motivo_no_apto) == (1, 0, "OPERADOR")
    assert out["3000000004"].apto == 1  # NULL network passes; a trailing space does not match
    assert out["6012345678"].motivo_no_apto == "TELEFONO"
    assert out["+573001234567"].motivo_no_apto == "TELEFONO"


def sms_rows(spark, rows):
    return spark.createDataFrame(rows, "provider int, phone string, sms bigint, cto_sms bigint, no_cto_sms bigint, "
                                       "date_last_sms timestamp_ntz, status string, network string")


def test_window_bounds(spark):
    times = [dt.datetime(2024, 1, 10, 23, 59, 59), dt.datetime(2024, 1, 11), dt.datetime(2024, 1, 25, 23, 59, 59, 500000),
             dt.datetime(2024, 1, 26), None]
    log = sms_rows(spark, [(1, str(i), 1, 0, 1, t, "S", "N") for i, t in enumerate(times)])
    kept = {r.phone for r in A.sms_summary(log, WINDOW).collect()}
    assert kept == {"1", "2"}


def test_latest_provider_wins_or_sums(spark, base_schema):
    log = sms_rows(spark, [(1, "3000000001", 5, 1, 4, dt.datetime(2024, 1, 12), "FAILED", "Carrier X"),
                           (2, "3000000001", 2, 1, 1, dt.datetime(2024, 1, 20), "ANSWERED", None)])
    latest = by_phone(A.pick_latest(A.sms_summary(log, WINDOW), "date_last_sms", "provider"))
    assert latest["3000000001"].sms == 2 and latest["3000000001"].network == "Otros Operadores"
    summed = by_phone(A.pick_latest(A.sms_summary(log, WINDOW), "date_last_sms", "provider", "sum",
                                    counters=("sms", "cto_sms", "no_cto_sms"), dates=("date_last_sms",)))
    assert summed["3000000001"].sms == 7 and summed["3000000001"].status == "ANSWERED"


def test_tie_goes_to_lowest_provider(spark):
    t = dt.datetime(2024, 1, 20)
    log = sms_rows(spark, [(3, "3000000001", 9, 0, 9, t, "A", "N"), (1, "3000000001", 4, 0, 4, t, "B", "N")])
    assert by_phone(A.pick_latest(A.sms_summary(log, WINDOW), "date_last_sms", "provider"))["3000000001"].sms == 4


def test_status_choice(spark):
    # SMS keeps the latest send's status; IVR and calls keep the alphabetically greatest.
    log = sms_rows(spark, [(1, "3000000001", 1, 0, 1, dt.datetime(2024, 1, 12), "FAILED", "N"),
                           (1, "3000000001", 1, 1, 0, dt.datetime(2024, 1, 20), "ANSWERED", "N")])
    assert A.sms_summary(log, WINDOW).first().status == "ANSWERED"
    ivr = spark.createDataFrame(
        [(1, "3000000001", 1, 0, 1, dt.datetime(2024, 1, 12), "FAILED", "N"),
         (1, "3000000001", 1, 1, 0, dt.datetime(2024, 1, 20), "ANSWERED", "N")],
        "provider int, phone string, ivr bigint, transferred bigint, no_cto_ivr bigint, date_last_ivr timestamp_ntz, "
        "status string, network string")
    assert A.ivr_summary(ivr, WINDOW).first().status == "FAILED"


def call_rows(spark, rows):
    return spark.createDataFrame(rows, "plataforma string, phone string, calls bigint, cto_calls bigint, "
                                       "no_cto_calls bigint, date_last_call timestamp_ntz, status string")


def test_calls_route_by_platform(spark, base_schema):
    base = make_base(spark, base_schema, [{"phone": "3000000001", "blaster": 4}])
    calls = call_rows(spark, [("INBOUND", "3000000001", 2, 0, 2, dt.datetime(2024, 1, 20), None),
                              ("PREDICTIVO", "3000000001", 3, 1, 2, dt.datetime(2024, 1, 19), "OK"),
                              ("MANUAL", "3000000001", 9, 9, 0, dt.datetime(2024, 1, 18), "OK")])
    out = A.overwrite_calls(base, A.calls_by_platform(calls, WINDOW)).first()
    assert (out.inb, out.out, out.blaster) == (2, 3, 4)
    assert out.date_last_cto_inb is None and out.last_status_inb == ""
    final = recompute_pressure(A.overwrite_calls(base, A.calls_by_platform(calls, WINDOW))).first()
    assert final.date_last_trx == dt.datetime(2024, 1, 20)


def test_matched_null_overwrites(spark, base_schema):
    base = make_base(spark, base_schema, [{"phone": "3000000001", "sms": 9}, {"phone": "3000000002", "sms": 9}])
    log = sms_rows(spark, [(1, "3000000002", None, None, None, dt.datetime(2024, 1, 20), "S", "N")])
    sms = A.pick_latest(A.sms_summary(log, WINDOW), "date_last_sms", "provider")
    out = by_phone(recompute_pressure(A.overwrite_matched(base, sms, A.SMS_MAPPING)))
    assert out["3000000001"].sms == 9
    assert out["3000000002"].sms is None and out["3000000002"].trx is None


def test_totals_and_ratio(spark, base_schema):
    base = make_base(spark, base_schema, [{"phone": "3000000001", "ivr": 1, "inb": 2, "blaster": 3, "out": 4,
                                           "sms": 10, "cto_sms": 1, "whatsapp": 50}])
    out = recompute_pressure(base).first()
    assert out.trx == 20 and out.ratio_trx == 0.3667


def test_refresh_laws_hold_on_odd_tables(spark, odd):
    base = table(spark, odd, "contact_base")
    out = refresh(base, table(spark, odd, "suppression_entries"), table(spark, odd, "sms_log"),
                  table(spark, odd, "ivr_log"), table(spark, odd, "call_log"), table(spark, odd, "whatsapp_log"),
                  "2026-11-25", 14)
    j = base.alias("b").join(out.alias("r"), "phone")
    assert out.count() == base.count() == j.count()
    assert j.where((F.col("b.apto") == 0) & (F.col("r.apto") == 1)).count() == 0
    for flag in ("exclusion_ventas", "exclusion_blacklist", "exclusion_pospago"):
        assert j.where((F.col(f"b.{flag}") == 1) & (F.col(f"r.{flag}") != 1)).count() == 0


def test_refresh_independent_of_partitioning(spark, sf001):
    names = ("contact_base", "suppression_entries", "sms_log", "ivr_log", "call_log", "whatsapp_log")
    t = {n: table(spark, sf001, n) for n in names}
    a = refresh(*[t[n] for n in names], "2026-11-25", 14)
    shuffled = {n: df.repartition(5, F.rand(7)) for n, df in t.items()}
    b = refresh(*[shuffled[n] for n in names], "2026-11-25", 14)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
