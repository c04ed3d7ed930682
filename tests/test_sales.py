import pytest

from contactflow.plans import sales
from contactflow.plans import sales_sql as sql
from tests.oracle import assert_same

CASES = [
    (sales.mail_route, sql.MAIL_ROUTE_SQL),
    (sales.attachment_intake, sql.ATTACHMENT_INTAKE_SQL),
    (sales.reporting_calendar, sql.REPORTING_CALENDAR_SQL),
    (sales.mail_intake_audit, sql.MAIL_INTAKE_AUDIT_SQL),
    (sales.sales_report_decode, sql.SALES_REPORT_DECODE_SQL),
    (sales.latest_report_per_campaign, sql.LATEST_REPORT_PER_CAMPAIGN_SQL),
    (sales.sales_refresh, sql.SALES_REFRESH_SQL),
    (sales.sales_upsert, sql.SALES_UPSERT_SQL),
    (sales.sales_reload, sql.SALES_RELOAD_SQL),
    (sales.sales_daily_totals, sql.SALES_DAILY_TOTALS_SQL),
    (sales.advisor_month_to_date, sql.ADVISOR_MONTH_TO_DATE_SQL),
    (sales.sales_reconciliation, sql.SALES_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(query(spark, tables_dir), tables_dir, reference)
