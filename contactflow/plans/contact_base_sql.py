"""Reference SQL (DuckDB dialect) for the contact-base jobs, over tables registered as views
under their names. Tests run it beside the Spark plans and compare results row by row.
Window: run date 2026-11-25, 14 days, i.e. [2026-11-11, 2026-11-26)."""

WINDOW_PREDICATE = "{ts} >= TIMESTAMP '2026-11-11 00:00:00' AND {ts} < TIMESTAMP '2026-11-26 00:00:00'"

SMS_SUMMARY_SQL = f"""
WITH w AS (
  SELECT provider, phone, sms, cto_sms, no_cto_sms, date_last_sms, status,
         CASE WHEN provider = 2 THEN 'Otros Operadores' ELSE network END AS network
  FROM sms_log WHERE {WINDOW_PREDICATE.format(ts='date_last_sms')}
)
SELECT provider, phone, CAST(SUM(sms) AS BIGINT) AS sms, CAST(SUM(cto_sms) AS BIGINT) AS cto_sms,
       CAST(SUM(no_cto_sms) AS BIGINT) AS no_cto_sms, MAX(date_last_sms) AS date_last_sms,
       first(status ORDER BY date_last_sms DESC, status DESC NULLS LAST, network DESC NULLS LAST) AS status,
       first(network ORDER BY date_last_sms DESC, status DESC NULLS LAST, network DESC NULLS LAST) AS network
FROM w GROUP BY provider, phone
"""

IVR_SUMMARY_SQL = f"""
SELECT provider, phone, CAST(SUM(ivr) AS BIGINT) AS ivr, CAST(SUM(transferred) AS BIGINT) AS transferred,
       CAST(SUM(no_cto_ivr) AS BIGINT) AS no_cto_ivr, MAX(date_last_ivr) AS date_last_ivr,
       MAX(status) AS status,
       first(network ORDER BY date_last_ivr DESC, network DESC NULLS LAST) AS network
FROM ivr_log WHERE {WINDOW_PREDICATE.format(ts='date_last_ivr')}
GROUP BY provider, phone
"""

CALLS_SUMMARY_SQL = f"""
SELECT plataforma, phone, CAST(SUM(calls) AS BIGINT) AS calls, CAST(SUM(cto_calls) AS BIGINT) AS cto_calls,
       CAST(SUM(no_cto_calls) AS BIGINT) AS no_cto_calls, MAX(date_last_call) AS date_last_call,
       MAX(CASE WHEN cto_calls >= 1 THEN date_last_call END) AS cto_date_max,
       COALESCE(MAX(status), '') AS status_name
FROM call_log WHERE {WINDOW_PREDICATE.format(ts='date_last_call')}
GROUP BY plataforma, phone
"""

WHATSAPP_SUMMARY_SQL = f"""
SELECT MES_FROM, right(MES_FROM, 10) AS phone, CAST(COUNT(*) AS BIGINT) AS cant_msg,
       CAST(COUNT(*) FILTER (WHERE MES_SMS_STATUS = 'received') AS BIGINT) AS cto_wpp,
       CAST(COUNT(*) FILTER (WHERE MES_SMS_STATUS = 'delivery_failed') AS BIGINT) AS no_cto_wpp,
       MAX(MES_CREATION_DATE) AS msg_date,
       MAX(CASE WHEN MES_SMS_STATUS = 'received' THEN MES_CREATION_DATE END) AS cto_date_max
FROM whatsapp_log WHERE {WINDOW_PREDICATE.format(ts='MES_CREATION_DATE')}
GROUP BY MES_FROM
"""

_ELIGIBILITY_CTES = """
lk AS (
  SELECT phone, bool_or(starts_with(list_name, 'ventas_')) AS on_sold,
         bool_or(list_name = 'blacklist') AS on_black, bool_or(list_name = 'pospago') AS on_post
  FROM suppression_entries WHERE phone IS NOT NULL GROUP BY phone
),
r1 AS (
  SELECT b.* REPLACE (
           CASE WHEN COALESCE(lk.on_sold, false) THEN 1 ELSE b.exclusion_ventas END AS exclusion_ventas,
           CASE WHEN COALESCE(lk.on_sold, false) THEN 0 ELSE b.apto END AS apto,
           CASE WHEN COALESCE(lk.on_sold, false) THEN 'VENTA' ELSE b.motivo_no_apto END AS motivo_no_apto),
         COALESCE(lk.on_black, false) AS on_black, COALESCE(lk.on_post, false) AS on_post
  FROM contact_base b LEFT JOIN lk ON b.phone = lk.phone
),
r2 AS (
  SELECT * REPLACE (
           CASE WHEN apto = 1 AND on_black THEN 1 ELSE exclusion_blacklist END AS exclusion_blacklist,
           CASE WHEN apto = 1 AND on_black THEN 0 ELSE apto END AS apto,
           CASE WHEN apto = 1 AND on_black THEN 'BLACKLIST' ELSE motivo_no_apto END AS motivo_no_apto)
  FROM r1
),
r3 AS (
  SELECT * REPLACE (CASE WHEN apto = 1 AND on_post THEN 1 ELSE exclusion_pospago END AS exclusion_pospago)
  FROM r2
),
r4 AS (
  SELECT * REPLACE (
           CASE WHEN apto = 1 AND network IS NOT NULL AND network NOT IN ('Otros Operadores', 'Claro (Comcel - Comunicacion Celular S.A.)') THEN 0 ELSE apto END AS apto,
           CASE WHEN apto = 1 AND network IS NOT NULL AND network NOT IN ('Otros Operadores', 'Claro (Comcel - Comunicacion Celular S.A.)') THEN 'OPERADOR' ELSE motivo_no_apto END AS motivo_no_apto)
  FROM r3
),
elig AS (
  SELECT * EXCLUDE (on_black, on_post) REPLACE (
           CASE WHEN apto = 1 AND phone IS NOT NULL AND NOT starts_with(phone, '3') THEN 0 ELSE apto END AS apto,
           CASE WHEN apto = 1 AND phone IS NOT NULL AND NOT starts_with(phone, '3') THEN 'TELEFONO' ELSE motivo_no_apto END AS motivo_no_apto)
  FROM r4
)"""

ELIGIBILITY_REFRESH_SQL = f"""
WITH {_ELIGIBILITY_CTES}
SELECT phone, network, apto, motivo_no_apto, exclusion_ventas, exclusion_blacklist, exclusion_pospago FROM elig
"""

ELIGIBILITY_REASONS_SQL = f"""
WITH {_ELIGIBILITY_CTES}
SELECT apto, motivo_no_apto, CAST(COUNT(*) AS BIGINT) AS phones,
       CAST(COUNT(*) FILTER (WHERE exclusion_ventas = 1) AS BIGINT) AS exclusion_ventas,
       CAST(COUNT(*) FILTER (WHERE exclusion_blacklist = 1) AS BIGINT) AS exclusion_blacklist,
       CAST(COUNT(*) FILTER (WHERE exclusion_pospago = 1) AS BIGINT) AS exclusion_pospago
FROM elig GROUP BY apto, motivo_no_apto
"""

_CHANNEL_CTES = f"""
sms_s AS ({SMS_SUMMARY_SQL}),
sms_w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY date_last_sms DESC, provider ASC) AS rn
                 FROM sms_s WHERE phone IS NOT NULL) WHERE rn = 1
),
ivr_s AS ({IVR_SUMMARY_SQL}),
ivr_w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY date_last_ivr DESC, provider ASC) AS rn
                 FROM ivr_s WHERE phone IS NOT NULL) WHERE rn = 1
),
calls_s AS ({CALLS_SUMMARY_SQL}),
wpp_s AS ({WHATSAPP_SUMMARY_SQL}),
wpp_w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY msg_date DESC, MES_FROM ASC) AS rn
                 FROM wpp_s WHERE phone IS NOT NULL) WHERE rn = 1
),
c1 AS (
  SELECT b.* REPLACE (
    CASE WHEN s.phone IS NOT NULL THEN s.sms ELSE b.sms END AS sms,
    CASE WHEN s.phone IS NOT NULL THEN s.cto_sms ELSE b.cto_sms END AS cto_sms,
    CASE WHEN s.phone IS NOT NULL THEN s.no_cto_sms ELSE b.no_cto_sms END AS no_cto_sms,
    CASE WHEN s.phone IS NOT NULL THEN s.date_last_sms ELSE b.date_last_sms END AS date_last_sms,
    CASE WHEN s.phone IS NOT NULL THEN s.status ELSE b.last_status_sms END AS last_status_sms,
    CASE WHEN s.phone IS NOT NULL THEN s.network ELSE b.network END AS network)
  FROM {{source}} b LEFT JOIN sms_w s ON b.phone = s.phone
),
c2 AS (
  SELECT b.* REPLACE (
    CASE WHEN s.phone IS NOT NULL THEN s.ivr ELSE b.ivr END AS ivr,
    CASE WHEN s.phone IS NOT NULL THEN s.transferred ELSE b.cto_ivr END AS cto_ivr,
    CASE WHEN s.phone IS NOT NULL THEN s.no_cto_ivr ELSE b.no_cto_ivr END AS no_cto_ivr,
    CASE WHEN s.phone IS NOT NULL THEN s.date_last_ivr ELSE b.date_last_ivr END AS date_last_ivr,
    CASE WHEN s.phone IS NOT NULL THEN s.date_last_ivr ELSE b.date_last_cto_ivr END AS date_last_cto_ivr,
    CASE WHEN s.phone IS NOT NULL THEN s.status ELSE b.last_status_ivr END AS last_status_ivr,
    CASE WHEN s.phone IS NOT NULL THEN s.network ELSE b.network END AS network)
  FROM c1 b LEFT JOIN ivr_w s ON b.phone = s.phone
),
c3 AS (
  SELECT b.* REPLACE (
    CASE WHEN i.phone IS NOT NULL THEN i.calls ELSE b.inb END AS inb,
    CASE WHEN i.phone IS NOT NULL THEN i.cto_calls ELSE b.cto_inb END AS cto_inb,
    CASE WHEN i.phone IS NOT NULL THEN i.no_cto_calls ELSE b.no_cto_inb END AS no_cto_inb,
    CASE WHEN i.phone IS NOT NULL THEN i.date_last_call ELSE b.date_last_inb END AS date_last_inb,
    CASE WHEN i.phone IS NOT NULL THEN i.cto_date_max ELSE b.date_last_cto_inb END AS date_last_cto_inb,
    CASE WHEN i.phone IS NOT NULL THEN i.status_name ELSE b.last_status_inb END AS last_status_inb,
    CASE WHEN o.phone IS NOT NULL THEN o.calls ELSE b.out END AS out,
    CASE WHEN o.phone IS NOT NULL THEN o.cto_calls ELSE b.cto_out END AS cto_out,
    CASE WHEN o.phone IS NOT NULL THEN o.no_cto_calls ELSE b.no_cto_out END AS no_cto_out,
    CASE WHEN o.phone IS NOT NULL THEN o.date_last_call ELSE b.date_last_out END AS date_last_out,
    CASE WHEN o.phone IS NOT NULL THEN o.cto_date_max ELSE b.date_last_cto_out END AS date_last_cto_out,
    CASE WHEN o.phone IS NOT NULL THEN o.status_name ELSE b.last_status_out END AS last_status_out,
    CASE WHEN x.phone IS NOT NULL THEN x.calls ELSE b.blaster END AS blaster,
    CASE WHEN x.phone IS NOT NULL THEN x.cto_calls ELSE b.cto_blaster END AS cto_blaster,
    CASE WHEN x.phone IS NOT NULL THEN x.no_cto_calls ELSE b.no_cto_blaster END AS no_cto_blaster,
    CASE WHEN x.phone IS NOT NULL THEN x.date_last_call ELSE b.date_last_blaster END AS date_last_blaster,
    CASE WHEN x.phone IS NOT NULL THEN x.cto_date_max ELSE b.date_last_cto_blaster END AS date_last_cto_blaster,
    CASE WHEN x.phone IS NOT NULL THEN x.status_name ELSE b.last_status_blaster END AS last_status_blaster)
  FROM c2 b
  LEFT JOIN (SELECT * FROM calls_s WHERE plataforma = 'INBOUND') i ON b.phone = i.phone
  LEFT JOIN (SELECT * FROM calls_s WHERE plataforma = 'PREDICTIVO') o ON b.phone = o.phone
  LEFT JOIN (SELECT * FROM calls_s WHERE plataforma = 'BLASTER') x ON b.phone = x.phone
),
chan AS (
  SELECT b.* REPLACE (
    CASE WHEN s.phone IS NOT NULL THEN s.cant_msg ELSE b.whatsapp END AS whatsapp,
    CASE WHEN s.phone IS NOT NULL THEN s.cto_wpp ELSE b.cto_whatsapp END AS cto_whatsapp,
    CASE WHEN s.phone IS NOT NULL THEN s.no_cto_wpp ELSE b.no_cto_whatsapp END AS no_cto_whatsapp,
    CASE WHEN s.phone IS NOT NULL THEN s.msg_date ELSE b.date_last_whastapp END AS date_last_whastapp,
    CASE WHEN s.phone IS NOT NULL THEN s.cto_date_max ELSE b.date_last_cto_whastapp END AS date_last_cto_whastapp)
  FROM c3 b LEFT JOIN wpp_w s ON b.phone = s.phone
)"""

_PRESSURE_SELECT = """
SELECT * REPLACE (
  ivr + inb + blaster + out + sms AS trx,
  cto_ivr + cto_inb + cto_blaster + cto_out + cto_sms AS cto_trx,
  no_cto_ivr + no_cto_inb + no_cto_blaster + no_cto_out + no_cto_sms AS no_cto_trx,
  round((ivr + inb + blaster + out + cto_sms) / 30.0, 4) AS ratio_trx,
  round((cto_ivr + cto_inb + cto_blaster + cto_out + cto_sms) / 30.0, 4) AS ratio_cto_trx,
  greatest(date_last_sms, date_last_ivr, date_last_inb, date_last_out, date_last_blaster) AS date_last_trx,
  greatest(date_last_sms, date_last_cto_ivr, date_last_cto_inb, date_last_cto_out, date_last_cto_blaster) AS date_last_cto_trx)
FROM {source}"""

CHANNEL_COLUMNS = ("phone, network, sms, cto_sms, no_cto_sms, date_last_sms, last_status_sms, ivr, cto_ivr, "
                   "no_cto_ivr, date_last_ivr, date_last_cto_ivr, last_status_ivr, inb, cto_inb, no_cto_inb, "
                   "date_last_inb, date_last_cto_inb, last_status_inb, out, cto_out, no_cto_out, date_last_out, "
                   "date_last_cto_out, last_status_out, blaster, cto_blaster, no_cto_blaster, date_last_blaster, "
                   "date_last_cto_blaster, last_status_blaster, whatsapp, cto_whatsapp, no_cto_whatsapp, "
                   "date_last_whastapp, date_last_cto_whastapp")

CHANNEL_ACTIVITY_REFRESH_SQL = f"""
WITH {_CHANNEL_CTES.replace('{source}', 'contact_base')}
SELECT {CHANNEL_COLUMNS} FROM chan
"""

CONTACT_PRESSURE_REFRESH_SQL = f"""
SELECT phone, trx, cto_trx, no_cto_trx, ratio_trx, ratio_cto_trx, date_last_trx, date_last_cto_trx
FROM ({_PRESSURE_SELECT.format(source='contact_base')})
"""

REFRESH_CTES = f"""{_ELIGIBILITY_CTES},
{_CHANNEL_CTES.replace('{source}', 'elig')},
refreshed AS ({_PRESSURE_SELECT.format(source='chan')})"""

CONTACT_BASE_REFRESH_SQL = f"""
WITH {REFRESH_CTES}
SELECT * FROM refreshed
"""

LOW_PRESSURE_TARGETS_SQL = f"""
WITH {REFRESH_CTES}
SELECT CAST(row_number() OVER (ORDER BY ratio_trx, phone) AS INTEGER) AS rank, phone, network, ratio_trx, trx, date_last_trx
FROM refreshed WHERE apto = 1 AND ratio_trx IS NOT NULL
ORDER BY ratio_trx, phone LIMIT 10000
"""

PRESSURE_DISTRIBUTION_SQL = f"""
WITH {REFRESH_CTES},
e AS (SELECT ratio_trx FROM refreshed WHERE apto = 1)
SELECT CAST(floor(CAST(ratio_trx AS DECIMAL(18, 4)) * 10) / 10 AS DOUBLE) AS bucket_low,
       CAST(COUNT(*) AS BIGINT) AS phones, COUNT(*) / (SELECT COUNT(*) FROM e) AS share
FROM e GROUP BY 1
"""

CARRIER_DRIFT_SQL = f"""
WITH {REFRESH_CTES}
SELECT b.phone, b.network AS old_network, r.network AS new_network, r.apto,
       (r.apto = 1 AND r.network IS NOT NULL AND r.network NOT IN ('Otros Operadores', 'Claro (Comcel - Comunicacion Celular S.A.)')) AS excluded_next
FROM contact_base b JOIN refreshed r ON b.phone = r.phone
WHERE b.network IS DISTINCT FROM r.network
"""

# A second run changes only rows the first left eligible whose (new) network fails the
# carrier rule: the other rules already saw the same values in the first run.
REFRESH_RERUN_CHANGES_SQL = f"""
WITH {REFRESH_CTES}
SELECT phone, network, apto AS apto_first, motivo_no_apto AS motivo_first, 0 AS apto_second,
       'OPERADOR' AS motivo_second
FROM refreshed
WHERE apto = 1 AND network IS NOT NULL AND network NOT IN ('Otros Operadores', 'Claro (Comcel - Comunicacion Celular S.A.)')
"""

_BASE_DIFF_COLUMNS = (
    "network", "apto", "motivo_no_apto", "exclusion_ventas", "exclusion_blacklist", "exclusion_pospago", "sms",
    "cto_sms", "no_cto_sms", "date_last_sms", "last_status_sms", "ivr", "cto_ivr", "no_cto_ivr", "date_last_ivr",
    "date_last_cto_ivr", "last_status_ivr", "inb", "cto_inb", "no_cto_inb", "date_last_inb", "date_last_cto_inb",
    "last_status_inb", "out", "cto_out", "no_cto_out", "date_last_out", "date_last_cto_out", "last_status_out",
    "blaster", "cto_blaster", "no_cto_blaster", "date_last_blaster", "date_last_cto_blaster", "last_status_blaster",
    "whatsapp", "cto_whatsapp", "no_cto_whatsapp", "date_last_whastapp", "date_last_cto_whastapp", "trx", "cto_trx",
    "no_cto_trx", "ratio_trx", "ratio_cto_trx", "date_last_trx", "date_last_cto_trx",
)


def _differs(c: str) -> str:
    if c.startswith("ratio_"):
        return f"round(b.{c}, 4) IS DISTINCT FROM round(r.{c}, 4)"
    return f"b.{c} IS DISTINCT FROM r.{c}"


BASE_REFRESH_DIFF_SQL = f"""
WITH {REFRESH_CTES},
counts AS (
  SELECT {', '.join(f"CAST(COUNT(*) FILTER (WHERE {_differs(c)}) AS BIGINT) AS {c}" for c in _BASE_DIFF_COLUMNS)}
  FROM contact_base b JOIN refreshed r ON b.phone = r.phone
)
SELECT column_name, changed FROM counts UNPIVOT (changed FOR column_name IN ({', '.join(_BASE_DIFF_COLUMNS)}))
"""

_REACHED = f"""
reached AS (
  SELECT phone, bool_or(ch = 'sms') AS r_sms, bool_or(ch = 'ivr') AS r_ivr, bool_or(ch = 'calls') AS r_calls,
         bool_or(ch = 'inb') AS r_inb, bool_or(ch = 'out') AS r_out, bool_or(ch = 'blaster') AS r_blaster,
         bool_or(ch = 'whatsapp') AS r_whatsapp
  FROM (
    SELECT phone, 'sms' AS ch FROM sms_log WHERE {WINDOW_PREDICATE.format(ts='date_last_sms')}
    UNION ALL SELECT phone, 'ivr' FROM ivr_log WHERE {WINDOW_PREDICATE.format(ts='date_last_ivr')}
    UNION ALL SELECT phone, 'calls' FROM call_log WHERE {WINDOW_PREDICATE.format(ts='date_last_call')}
    UNION ALL SELECT phone, CASE plataforma WHEN 'INBOUND' THEN 'inb' WHEN 'PREDICTIVO' THEN 'out'
                                            WHEN 'BLASTER' THEN 'blaster' END
      FROM call_log WHERE {WINDOW_PREDICATE.format(ts='date_last_call')} AND plataforma IN ('INBOUND', 'PREDICTIVO', 'BLASTER')
    UNION ALL SELECT right(MES_FROM, 10), 'whatsapp' FROM whatsapp_log WHERE {WINDOW_PREDICATE.format(ts='MES_CREATION_DATE')}
  ) WHERE phone IS NOT NULL GROUP BY phone
)"""

CHANNEL_OVERLAP_SQL = f"""
WITH {_REACHED}
SELECT COALESCE(r.r_sms, false) AS sms, COALESCE(r.r_ivr, false) AS ivr, COALESCE(r.r_calls, false) AS calls,
       COALESCE(r.r_whatsapp, false) AS whatsapp, CAST(COUNT(*) AS BIGINT) AS phones
FROM contact_base b LEFT JOIN reached r ON b.phone = r.phone
GROUP BY 1, 2, 3, 4
"""

STALE_ACTIVITY_ROWS_SQL = f"""
WITH {_REACHED},
j AS (SELECT b.*, r.* EXCLUDE (phone) FROM contact_base b LEFT JOIN reached r ON b.phone = r.phone)
{' UNION ALL '.join(
    f"SELECT '{c}' AS channel, CAST(COUNT(*) FILTER (WHERE NOT COALESCE(r_{c}, false)) AS BIGINT) AS unmatched, "
    f"CAST(COUNT(*) FILTER (WHERE NOT COALESCE(r_{c}, false) AND {c} > 0) AS BIGINT) AS stale FROM j"
    for c in ('sms', 'ivr', 'inb', 'out', 'blaster', 'whatsapp'))}
"""

MULTI_MATCH_AUDIT_SQL = f"""
WITH s AS ({SMS_SUMMARY_SQL}), i AS ({IVR_SUMMARY_SQL}), w AS ({WHATSAPP_SUMMARY_SQL}),
u AS (
  SELECT 'sms' AS channel, phone, CAST(provider AS VARCHAR) AS source, provider AS ord, sms AS attempts,
         date_last_sms AS last FROM s
  UNION ALL SELECT 'ivr', phone, CAST(provider AS VARCHAR), provider, ivr, date_last_ivr FROM i
  UNION ALL SELECT 'whatsapp', phone, MES_FROM, 0, cant_msg, msg_date FROM w
)
SELECT channel, phone, CAST(COUNT(*) AS BIGINT) AS sources,
       first(source ORDER BY last DESC, ord ASC, source ASC) AS winner,
       first(attempts ORDER BY last DESC, ord ASC, source ASC) AS attempts_winner,
       CAST(SUM(attempts) AS BIGINT) AS attempts_sum
FROM u WHERE phone IS NOT NULL GROUP BY channel, phone HAVING COUNT(*) >= 2
"""


def _summed(cte: str, counters: tuple[str, ...], dates: tuple[str, ...], source: str) -> str:
    """A winner CTE turned into its 'sum' form: counters added over all of the phone's
    summaries, dates the latest of each, labels still from the latest summary."""
    sums = ", ".join([f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in counters] + [f"MAX({d}) AS {d}" for d in dates])
    repl = ", ".join(f"t.{c} AS {c}" for c in (*counters, *dates))
    return (f"SELECT w.* REPLACE ({repl}) FROM ({cte}) w JOIN "
            f"(SELECT phone, {sums} FROM {source} WHERE phone IS NOT NULL GROUP BY phone) t ON w.phone = t.phone")


_SMS_W = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY date_last_sms DESC, provider ASC) AS rn\n"
          "                 FROM sms_s WHERE phone IS NOT NULL) WHERE rn = 1")
_IVR_W = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY date_last_ivr DESC, provider ASC) AS rn\n"
          "                 FROM ivr_s WHERE phone IS NOT NULL) WHERE rn = 1")
_WPP_W = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY msg_date DESC, MES_FROM ASC) AS rn\n"
          "                 FROM wpp_s WHERE phone IS NOT NULL) WHERE rn = 1")

_SUMMED_CTES = (REFRESH_CTES
                .replace(_SMS_W, _summed(_SMS_W, ("sms", "cto_sms", "no_cto_sms"), ("date_last_sms",), "sms_s"))
                .replace(_IVR_W, _summed(_IVR_W, ("ivr", "transferred", "no_cto_ivr"), ("date_last_ivr",), "ivr_s"))
                .replace(_WPP_W, _summed(_WPP_W, ("cant_msg", "cto_wpp", "no_cto_wpp"), ("msg_date", "cto_date_max"),
                                         "wpp_s")))

CONTACT_BASE_REFRESH_SUMMED_SQL = f"""
WITH {_SUMMED_CTES}
SELECT * FROM refreshed
"""
