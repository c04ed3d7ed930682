"""Reference SQL (DuckDB dialect) for the streaming jobs' final results, which must equal the
same totals computed on the whole tables at once."""

from contactflow.plans.activity_sql import WHATSAPP_DAILY_STATUS_SQL
from contactflow.plans.leads_sql import LEAD_INTAKE_SQL
from contactflow.plans.sales_sql import ATTACHMENT_INTAKE_SQL

CHANNEL_TOTALS_SQL = """
WITH a AS (
  SELECT 'sms' AS source, phone, sms AS attempts, cto_sms AS contacts, date_last_sms AS ts FROM sms_log
  UNION ALL SELECT 'ivr', phone, ivr, transferred, date_last_ivr FROM ivr_log
  UNION ALL SELECT 'calls', phone, calls, cto_calls, date_last_call FROM call_log
)
SELECT source, phone, CAST(SUM(attempts) AS BIGINT) AS attempts, CAST(SUM(contacts) AS BIGINT) AS contacts,
       MAX(ts) AS last_ts
FROM a WHERE phone IS NOT NULL GROUP BY source, phone
"""

PRESSURE_ALERTS_SQL = """
WITH a AS (
  SELECT phone, date_last_sms AS ts, sms AS attempts FROM sms_log
  UNION ALL SELECT phone, date_last_ivr, ivr FROM ivr_log
  UNION ALL SELECT phone, date_last_call, calls FROM call_log
)
SELECT phone, CAST(ts AS DATE) AS day, CAST(SUM(attempts) AS BIGINT) AS attempts
FROM a WHERE phone IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2 HAVING SUM(attempts) > 50
"""

STREAMING_CHANNEL_TOTALS_SQL = CHANNEL_TOTALS_SQL
STREAMING_PRESSURE_ALERTS_SQL = PRESSURE_ALERTS_SQL
STREAMING_WHATSAPP_STATUS_SQL = WHATSAPP_DAILY_STATUS_SQL
STREAMING_LEAD_INTAKE_SQL = LEAD_INTAKE_SQL
STREAMING_MAIL_INTAKE_SQL = ATTACHMENT_INTAKE_SQL
