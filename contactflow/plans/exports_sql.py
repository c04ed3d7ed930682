"""Reference SQL (DuckDB dialect) for the exports: what the written files must read back as."""

from contactflow.plans.contact_base_sql import REFRESH_CTES
from contactflow.plans.leads_sql import LEAD_INTAKE_SQL

CSV_EXPORT_SQL = "SELECT phone, network, apto, ratio_trx FROM contact_base"

CSV_EXPORT_CHUNKED_SQL = """
SELECT phone, network, CAST(round(CAST(ratio_trx AS DECIMAL(38, 4)), 2) AS VARCHAR) AS ratio_trx FROM contact_base
"""

DIALER_LIST_EXPORT_SQL = f"""
WITH {REFRESH_CTES}
SELECT CAST(row_number() OVER (ORDER BY ratio_trx ASC NULLS LAST, phone) AS BIGINT) AS position, phone, network,
       CAST(round(CAST(ratio_trx AS DECIMAL(38, 4)), 2) AS VARCHAR) AS ratio_trx,
       strftime(date_last_trx, '%Y-%m-%d %H:%M:%S') AS date_last_trx
FROM refreshed WHERE apto = 1
"""

WORKBOOK_EXPORT_SQL = LEAD_INTAKE_SQL
