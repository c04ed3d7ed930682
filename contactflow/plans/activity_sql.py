r"""Reference SQL (DuckDB dialect) for the activity-log reports and validations.
Window: run date 2026-11-25, 14 days, i.e. [2026-11-11, 2026-11-26)."""

_ATTEMPTS = r"""
attempts AS (
  SELECT 'sms' AS source, phone, date_last_sms AS ts, sms AS attempts, cto_sms AS contacts,
         COALESCE(cto_sms >= 1, false) AS is_contact FROM sms_log
  UNION ALL
  SELECT 'ivr', phone, date_last_ivr, ivr, transferred, COALESCE(transferred >= 1, false) FROM ivr_log
  UNION ALL
  SELECT 'calls', phone, date_last_call, calls, cto_calls, COALESCE(cto_calls >= 1, false) FROM call_log
  UNION ALL
  SELECT 'whatsapp', right(MES_FROM, 10), MES_CREATION_DATE, 1,
         CASE WHEN MES_SMS_STATUS = 'received' THEN 1 ELSE 0 END, COALESCE(MES_SMS_STATUS = 'received', false)
  FROM whatsapp_log
)"""

_WINDOW_ACTIVITY = _ATTEMPTS + r""",
wa AS (
  SELECT source, phone, COUNT(*) AS log_rows, SUM(attempts) AS attempts, SUM(contacts) AS contacts, MAX(ts) AS last_ts
  FROM attempts
  WHERE ts >= TIMESTAMP '2026-11-11 00:00:00' AND ts < TIMESTAMP '2026-11-26 00:00:00' AND phone IS NOT NULL
  GROUP BY source, phone
)"""

CHANNEL_DAILY_ACTIVITY_SQL = f"""
WITH {_ATTEMPTS}
SELECT CAST(ts AS DATE) AS day, source, CAST(SUM(attempts) AS BIGINT) AS attempts,
       CAST(SUM(contacts) AS BIGINT) AS contacts, CAST(COUNT(DISTINCT phone) AS BIGINT) AS phones
FROM attempts WHERE ts IS NOT NULL GROUP BY 1, 2
"""

HOURLY_CONTACT_RATE_SQL = """
SELECT plataforma, CAST(hour(date_last_call) AS INTEGER) AS hour, CAST(SUM(calls) AS BIGINT) AS calls,
       CAST(SUM(cto_calls) AS BIGINT) AS cto_calls,
       CASE WHEN SUM(calls) <> 0 THEN SUM(cto_calls) / SUM(calls) END AS rate
FROM call_log WHERE date_last_call IS NOT NULL GROUP BY 1, 2
"""

PROVIDER_COMPARISON_SQL = """
WITH u AS (
  SELECT 'sms' AS source, provider, phone, sms AS a, cto_sms AS c FROM sms_log
  WHERE date_last_sms >= TIMESTAMP '2026-11-11 00:00:00' AND date_last_sms < TIMESTAMP '2026-11-26 00:00:00'
  UNION ALL
  SELECT 'ivr', provider, phone, ivr, transferred FROM ivr_log
  WHERE date_last_ivr >= TIMESTAMP '2026-11-11 00:00:00' AND date_last_ivr < TIMESTAMP '2026-11-26 00:00:00'
)
SELECT source, provider, CAST(COUNT(*) AS BIGINT) AS log_rows, CAST(SUM(a) AS BIGINT) AS attempts,
       CAST(SUM(c) AS BIGINT) AS contacts, CAST(COUNT(DISTINCT phone) AS BIGINT) AS phones,
       CASE WHEN SUM(a) <> 0 THEN SUM(c) / SUM(a) END AS rate
FROM u GROUP BY source, provider
"""

WHATSAPP_DAILY_STATUS_SQL = """
SELECT CAST(MES_CREATION_DATE AS DATE) AS day, MES_SMS_STATUS, CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(DISTINCT MES_FROM) AS BIGINT) AS senders
FROM whatsapp_log WHERE MES_CREATION_DATE IS NOT NULL GROUP BY 1, 2
"""

SUPPRESSION_VIOLATIONS_SQL = f"""
WITH {_WINDOW_ACTIVITY},
listed AS (
  SELECT DISTINCT list_name, phone FROM suppression_entries
  WHERE (starts_with(list_name, 'ventas_') OR list_name = 'blacklist') AND phone IS NOT NULL
)
SELECT l.list_name, w.source, w.phone, CAST(w.attempts AS BIGINT) AS attempts, CAST(w.contacts AS BIGINT) AS contacts,
       w.last_ts
FROM listed l JOIN wa w ON l.phone = w.phone
"""

UNKNOWN_PHONE_ACTIVITY_SQL = f"""
WITH {_WINDOW_ACTIVITY}
SELECT source, CAST(SUM(log_rows) AS BIGINT) AS log_rows, CAST(SUM(attempts) AS BIGINT) AS attempts,
       CAST(COUNT(*) AS BIGINT) AS phones
FROM wa WHERE phone NOT IN (SELECT phone FROM contact_base)
GROUP BY source
"""

HEAVY_HITTER_PHONES_SQL = """
SELECT phone, CAST(COUNT(*) AS BIGINT) AS est_rows FROM call_log WHERE phone IS NOT NULL
GROUP BY phone HAVING COUNT(*) >= 0.005 * (SELECT COUNT(*) FROM call_log)
"""

ROLLING_CONTACT_PRESSURE_SQL = f"""
WITH {_ATTEMPTS},
daily AS (
  SELECT phone, CAST(ts AS DATE) AS day, SUM(attempts) AS attempts FROM attempts
  WHERE source IN ('sms', 'ivr', 'calls') AND phone IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
rolled AS (
  SELECT phone, day, SUM(attempts) OVER (PARTITION BY phone ORDER BY day
                                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS w
  FROM daily
)
SELECT phone, CAST(MAX(w) AS BIGINT) AS peak_attempts, arg_min(day, CASE WHEN w IS NULL THEN NULL ELSE -w END) AS peak_day,
       CAST(COUNT(*) AS BIGINT) AS active_days
FROM rolled GROUP BY phone HAVING MAX(w) > 20
"""

PHONE_LAST_TOUCH_SQL = f"""
WITH {_ATTEMPTS},
a AS (SELECT * FROM attempts WHERE phone IS NOT NULL AND ts IS NOT NULL)
SELECT phone, MAX(ts) AS last_attempt, first(source ORDER BY ts DESC, source ASC) AS last_source,
       MAX(CASE WHEN is_contact THEN ts END) AS last_contact
FROM a GROUP BY phone
"""

SUPPRESSION_LIST_STATS_SQL = """
WITH pairs AS (SELECT DISTINCT list_name, phone FROM suppression_entries WHERE phone IS NOT NULL),
lists AS (SELECT phone, COUNT(*) AS n FROM pairs GROUP BY phone),
per AS (
  SELECT p.list_name, COUNT(*) AS phones, COUNT(b.phone) AS in_base, COUNT(*) FILTER (WHERE l.n >= 2) AS on_other
  FROM pairs p JOIN lists l ON p.phone = l.phone LEFT JOIN contact_base b ON p.phone = b.phone
  GROUP BY p.list_name
),
counts AS (
  SELECT list_name, COUNT(*) AS entries, COUNT(*) FILTER (WHERE phone IS NULL) AS null_entries
  FROM suppression_entries GROUP BY list_name
)
SELECT c.list_name, CAST(c.entries AS BIGINT) AS entries, CAST(c.null_entries AS BIGINT) AS null_entries,
       CAST(COALESCE(p.phones, 0) AS BIGINT) AS phones, CAST(COALESCE(p.in_base, 0) AS BIGINT) AS in_base,
       CAST(COALESCE(p.on_other, 0) AS BIGINT) AS on_other_lists
FROM counts c LEFT JOIN per p ON c.list_name = p.list_name
"""

BASE_VALIDATION_SQL = """
WITH r AS (
  SELECT phone, list_filter([
    CASE WHEN COALESCE(counter_sum, false) THEN 'counter_sum' END,
    CASE WHEN COALESCE(negative_counter, false) THEN 'negative_counter' END,
    CASE WHEN COALESCE(network IS NULL, false) THEN 'network_null' END,
    CASE WHEN COALESCE(NOT regexp_matches(phone, '^(60[0-9]{8}|3[0-9]{9})$'), false) THEN 'phone_format' END,
    CASE WHEN COALESCE(apto NOT IN (0, 1), false) THEN 'apto_value' END,
    CASE WHEN COALESCE((apto = 0 AND motivo_no_apto IS NULL) OR (apto = 1 AND motivo_no_apto IS NOT NULL), false) THEN 'reason_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *,
          COALESCE(sms < 0, false) OR COALESCE(cto_sms < 0, false) OR COALESCE(no_cto_sms < 0, false)
          OR COALESCE(ivr < 0, false) OR COALESCE(cto_ivr < 0, false) OR COALESCE(no_cto_ivr < 0, false)
          OR COALESCE(inb < 0, false) OR COALESCE(cto_inb < 0, false) OR COALESCE(no_cto_inb < 0, false)
          OR COALESCE(out < 0, false) OR COALESCE(cto_out < 0, false) OR COALESCE(no_cto_out < 0, false)
          OR COALESCE(blaster < 0, false) OR COALESCE(cto_blaster < 0, false) OR COALESCE(no_cto_blaster < 0, false)
          OR COALESCE(whatsapp < 0, false) OR COALESCE(cto_whatsapp < 0, false) OR COALESCE(no_cto_whatsapp < 0, false)
          OR COALESCE(trx < 0, false) OR COALESCE(cto_trx < 0, false) OR COALESCE(no_cto_trx < 0, false)
          AS negative_counter,
          COALESCE(cto_sms + no_cto_sms <> sms, false) OR COALESCE(cto_ivr + no_cto_ivr <> ivr, false)
          OR COALESCE(cto_inb + no_cto_inb <> inb, false) OR COALESCE(cto_out + no_cto_out <> out, false)
          OR COALESCE(cto_blaster + no_cto_blaster <> blaster, false)
          OR COALESCE(cto_whatsapp + no_cto_whatsapp <> whatsapp, false) AS counter_sum
        FROM contact_base)
)
SELECT phone, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
"""


def _log_validation(log: str, phone: str, ts: str, counters: tuple[str, str, str] | None) -> str:
    if counters:
        a, c, n = counters
        null_counter = f"({a} IS NULL OR {c} IS NULL OR {n} IS NULL)"
        negative = f"(COALESCE({a} < 0, false) OR COALESCE({c} < 0, false) OR COALESCE({n} < 0, false))"
        counter_sum = f"COALESCE({c} + {n} <> {a}, false)"
    else:
        null_counter = negative = counter_sum = "false"
    return f"""
SELECT '{log}' AS log_name, check_name, CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total FROM (
  SELECT COUNT(*) AS total,
    COUNT(*) FILTER (WHERE {phone} IS NULL) AS null_phone,
    COUNT(*) FILTER (WHERE {ts} IS NULL) AS null_time,
    COUNT(*) FILTER (WHERE {ts} < TIMESTAMP '2026-09-01 00:00:00' OR {ts} >= TIMESTAMP '2026-12-01 00:00:00') AS outside_span,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {log})) AS repeat,
    COUNT(*) FILTER (WHERE {null_counter}) AS null_counter,
    COUNT(*) FILTER (WHERE {negative}) AS negative_counter,
    COUNT(*) FILTER (WHERE {counter_sum}) AS counter_sum,
    COUNT(*) FILTER (WHERE {phone} IS NOT NULL AND NOT regexp_matches({phone}, '^(60[0-9]{{8}}|3[0-9]{{9}})$')) AS bad_phone
  FROM {log}
) UNPIVOT (failed FOR check_name IN (null_phone, null_time, outside_span, repeat, null_counter, negative_counter,
                                    counter_sum, bad_phone))"""


ACTIVITY_LOG_VALIDATION_SQL = "\nUNION ALL\n".join([
    _log_validation("sms_log", "phone", "date_last_sms", ("sms", "cto_sms", "no_cto_sms")),
    _log_validation("ivr_log", "phone", "date_last_ivr", ("ivr", "transferred", "no_cto_ivr")),
    _log_validation("call_log", "phone", "date_last_call", ("calls", "cto_calls", "no_cto_calls")),
    _log_validation("whatsapp_log", "right(MES_FROM, 10)", "MES_CREATION_DATE", None),
])

ATTEMPTS_TO_FIRST_CONTACT_SQL = f"""
WITH {_ATTEMPTS},
a AS (SELECT * FROM attempts WHERE source <> 'whatsapp' AND phone IS NOT NULL AND ts IS NOT NULL),
reached AS (SELECT phone, MIN(ts) FILTER (WHERE is_contact) AS first FROM a GROUP BY phone),
t AS (
  SELECT r.phone, CASE WHEN r.first IS NOT NULL THEN
           (SELECT CAST(SUM(COALESCE(a.attempts, 0)) AS BIGINT) FROM a WHERE a.phone = r.phone AND a.ts <= r.first) END AS tries
  FROM reached r
),
per AS (SELECT tries, COUNT(*) AS phones FROM t GROUP BY tries)
SELECT tries, phones,
       CASE WHEN tries IS NOT NULL
            THEN (SELECT SUM(q.phones) FROM per q WHERE q.tries <= per.tries) / (SELECT SUM(phones) FROM per) END AS reached_share
FROM per
"""
