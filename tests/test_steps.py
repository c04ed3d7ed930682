import pytest

from contactflow.plans import steps
from contactflow.plans import steps_sql as sql
from tests.oracle import assert_same

CASES = [
    (steps.exclude_sold, sql.EXCLUDE_SOLD_SQL),
    (steps.exclude_blacklist, sql.EXCLUDE_BLACKLIST_SQL),
    (steps.flag_postpaid, sql.FLAG_POSTPAID_SQL),
    (steps.exclude_carrier, sql.EXCLUDE_CARRIER_SQL),
    (steps.exclude_prefix, sql.EXCLUDE_PREFIX_SQL),
    (steps.sold_phones_union, sql.SOLD_PHONES_UNION_SQL),
    (steps.apply_sms, sql.APPLY_SMS_SQL),
    (steps.apply_ivr, sql.APPLY_IVR_SQL),
    (steps.apply_calls, sql.APPLY_CALLS_SQL),
    (steps.apply_whatsapp, sql.APPLY_WHATSAPP_SQL),
    (steps.provider_union, sql.PROVIDER_UNION_SQL),
    (steps.lookback_filter, sql.LOOKBACK_FILTER_SQL),
    (steps.contact_totals, sql.CONTACT_TOTALS_SQL),
    (steps.contact_ratios, sql.CONTACT_RATIOS_SQL),
    (steps.last_activity, sql.LAST_ACTIVITY_SQL),
    (steps.lead_conform, sql.LEAD_CONFORM_SQL),
    (steps.identifier_to_string, sql.IDENTIFIER_TO_STRING_SQL),
    (steps.phone_unpivot, sql.PHONE_UNPIVOT_SQL),
    (steps.phone_drop_blank, sql.PHONE_DROP_BLANK_SQL),
    (steps.phone_dedup, sql.PHONE_DEDUP_SQL),
    (steps.mail_day_filter, sql.MAIL_DAY_FILTER_SQL),
    (steps.serial_to_timestamp, sql.SERIAL_TO_TIMESTAMP_SQL),
    (steps.sales_conform_home, sql.SALES_CONFORM_HOME_SQL),
    (steps.sales_conform_mobile, sql.SALES_CONFORM_MOBILE_SQL),
    (steps.month_to_date_filter, sql.MONTH_TO_DATE_FILTER_SQL),
    (steps.load_stamp, sql.LOAD_STAMP_SQL),
    (steps.phone_suffix_step, sql.PHONE_SUFFIX_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(query(spark, tables_dir), tables_dir, reference)


def test_stack_providers(spark):
    a = spark.createDataFrame([("3000000001", 2, "X")], "phone string, sms long, network string")
    b = spark.createDataFrame([("3000000002", 5)], "phone string, sms long")
    from contactflow.operators.activity import stack_providers
    out = sorted(tuple(r) for r in stack_providers({1: a, 2: b}, {2: {"network": "Otros Operadores"}})
                 .select("provider", "phone", "sms", "network").collect())
    assert out == [(1, "3000000001", 2, "X"), (2, "3000000002", 5, "Otros Operadores")]
