r"""Reference SQL (DuckDB dialect) for the single job steps."""

from contactflow.plans.activity_sql import _ATTEMPTS
from contactflow.plans.contact_base_sql import _CHANNEL_CTES, CHANNEL_COLUMNS
from contactflow.plans.leads_sql import _NORMALIZED
from contactflow.plans.sales_sql import _DECODED
from contactflow.settings import LEAD_ATTRIBUTES, LEAD_HEADERS, LEAD_PHONE_SLOTS

_LOOKUP = """
lk AS (
  SELECT phone, bool_or(starts_with(list_name, 'ventas_')) AS on_sold,
         bool_or(list_name = 'blacklist') AS on_black, bool_or(list_name = 'pospago') AS on_post
  FROM suppression_entries WHERE phone IS NOT NULL GROUP BY phone
)"""
_ELIG_COLS = "phone, network, apto, motivo_no_apto, exclusion_ventas, exclusion_blacklist, exclusion_pospago"

EXCLUDE_SOLD_SQL = f"""
WITH {_LOOKUP}
SELECT b.phone, b.network,
       CASE WHEN lk.on_sold THEN 0 ELSE b.apto END AS apto,
       CASE WHEN lk.on_sold THEN 'VENTA' ELSE b.motivo_no_apto END AS motivo_no_apto,
       CASE WHEN lk.on_sold THEN 1 ELSE b.exclusion_ventas END AS exclusion_ventas,
       b.exclusion_blacklist, b.exclusion_pospago
FROM contact_base b LEFT JOIN lk ON b.phone = lk.phone
"""

EXCLUDE_BLACKLIST_SQL = f"""
WITH {_LOOKUP}
SELECT b.phone, b.network,
       CASE WHEN b.apto = 1 AND lk.on_black THEN 0 ELSE b.apto END AS apto,
       CASE WHEN b.apto = 1 AND lk.on_black THEN 'BLACKLIST' ELSE b.motivo_no_apto END AS motivo_no_apto,
       b.exclusion_ventas,
       CASE WHEN b.apto = 1 AND lk.on_black THEN 1 ELSE b.exclusion_blacklist END AS exclusion_blacklist,
       b.exclusion_pospago
FROM contact_base b LEFT JOIN lk ON b.phone = lk.phone
"""

FLAG_POSTPAID_SQL = f"""
WITH {_LOOKUP}
SELECT b.phone, b.network, b.apto, b.motivo_no_apto, b.exclusion_ventas, b.exclusion_blacklist,
       CASE WHEN b.apto = 1 AND lk.on_post THEN 1 ELSE b.exclusion_pospago END AS exclusion_pospago
FROM contact_base b LEFT JOIN lk ON b.phone = lk.phone
"""

_CARRIER = ("apto = 1 AND network IS NOT NULL AND network NOT IN "
            "('Otros Operadores', 'Claro (Comcel - Comunicacion Celular S.A.)')")
EXCLUDE_CARRIER_SQL = f"""
SELECT phone, network, CASE WHEN {_CARRIER} THEN 0 ELSE apto END AS apto,
       CASE WHEN {_CARRIER} THEN 'OPERADOR' ELSE motivo_no_apto END AS motivo_no_apto,
       exclusion_ventas, exclusion_blacklist, exclusion_pospago
FROM contact_base
"""

_PREFIX = "apto = 1 AND phone IS NOT NULL AND NOT starts_with(phone, '3')"
EXCLUDE_PREFIX_SQL = f"""
SELECT phone, network, CASE WHEN {_PREFIX} THEN 0 ELSE apto END AS apto,
       CASE WHEN {_PREFIX} THEN 'TELEFONO' ELSE motivo_no_apto END AS motivo_no_apto,
       exclusion_ventas, exclusion_blacklist, exclusion_pospago
FROM contact_base
"""

SOLD_PHONES_UNION_SQL = """
SELECT phone FROM suppression_entries WHERE list_name = 'ventas_port'
UNION ALL SELECT phone FROM suppression_entries WHERE list_name = 'ventas_mig'
UNION ALL SELECT phone FROM suppression_entries WHERE list_name = 'ventas_hog'
UNION ALL SELECT phone FROM suppression_entries WHERE list_name = 'ventas_other'
"""

_CH = _CHANNEL_CTES.replace("{source}", "contact_base")
APPLY_SMS_SQL = f"WITH {_CH} SELECT {CHANNEL_COLUMNS} FROM c1"
APPLY_IVR_SQL = f"WITH {_CH.replace('FROM c1 b LEFT JOIN ivr_w', 'FROM contact_base b LEFT JOIN ivr_w')} SELECT {CHANNEL_COLUMNS} FROM c2"
APPLY_CALLS_SQL = f"WITH {_CH.replace('FROM c2 b', 'FROM contact_base b')} SELECT {CHANNEL_COLUMNS} FROM c3"
APPLY_WHATSAPP_SQL = f"WITH {_CH.replace('FROM c3 b LEFT JOIN wpp_w', 'FROM contact_base b LEFT JOIN wpp_w')} SELECT {CHANNEL_COLUMNS} FROM chan"

PROVIDER_UNION_SQL = """
SELECT * REPLACE (CASE WHEN provider = 2 THEN 'Otros Operadores' ELSE network END AS network) FROM sms_log
"""

LOOKBACK_FILTER_SQL = f"""
WITH {_ATTEMPTS}
SELECT * FROM attempts WHERE ts >= TIMESTAMP '2026-11-11 00:00:00' AND ts < TIMESTAMP '2026-11-26 00:00:00'
"""

PHONE_SUFFIX_SQL = "SELECT DISTINCT MES_FROM, right(MES_FROM, 10) AS phone FROM whatsapp_log"

CONTACT_TOTALS_SQL = """
SELECT phone, ivr + inb + blaster + out + sms AS trx, cto_ivr + cto_inb + cto_blaster + cto_out + cto_sms AS cto_trx,
       no_cto_ivr + no_cto_inb + no_cto_blaster + no_cto_out + no_cto_sms AS no_cto_trx
FROM contact_base
"""

CONTACT_RATIOS_SQL = """
SELECT phone, round((ivr + inb + blaster + out + cto_sms) / 30.0, 4) AS ratio_trx,
       round((cto_ivr + cto_inb + cto_blaster + cto_out + cto_sms) / 30.0, 4) AS ratio_cto_trx
FROM contact_base
"""

LAST_ACTIVITY_SQL = """
SELECT phone, greatest(date_last_sms, date_last_ivr, date_last_inb, date_last_out, date_last_blaster) AS date_last_trx,
       greatest(date_last_sms, date_last_cto_ivr, date_last_cto_inb, date_last_cto_out, date_last_cto_blaster)
         AS date_last_cto_trx
FROM contact_base
"""

LEAD_CONFORM_SQL = f"SELECT source_file, source_row, {', '.join(LEAD_HEADERS)} FROM lead_rows"

_IDS = ", ".join(
    f"CASE WHEN regexp_matches({c}, '^[0-9]+\\.0$') THEN regexp_extract({c}, '^([0-9]+)\\.0$', 1) ELSE {c} END AS {c}"
    for c in ("idasignacion", *LEAD_PHONE_SLOTS))
IDENTIFIER_TO_STRING_SQL = f"SELECT source_file, source_row, {_IDS} FROM lead_rows"

PHONE_UNPIVOT_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, source_row, {', '.join(LEAD_ATTRIBUTES)}, {i} AS slot_no, '{s}' AS slot, {s} AS raw "
    f"FROM lead_rows WHERE ends_with(source_file, '.xlsx')"
    for i, s in enumerate(LEAD_PHONE_SLOTS))

PHONE_DROP_BLANK_SQL = f"""
WITH {_NORMALIZED}
SELECT source_file, source_row, slot_no, slot, phone FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx')
"""

PHONE_DEDUP_SQL = f"""
WITH {_NORMALIZED}
SELECT source_file, phone, slot, source_row FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, phone ORDER BY slot_no, source_row) AS rn
  FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx'))
WHERE rn = 1
"""

MAIL_DAY_FILTER_SQL = """
SELECT message_id, received_ts, sender FROM mail_messages
WHERE received_ts >= TIMESTAMP '2026-11-25 00:00:00' AND received_ts < TIMESTAMP '2026-11-26 00:00:00'
"""

SERIAL_TO_TIMESTAMP_SQL = r"""
SELECT message_id, attachment_no, row_no, cells[1] AS raw,
  CASE WHEN cells[1] IS NULL OR trim(cells[1]) = '' THEN NULL
       WHEN regexp_matches(cells[1], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(CAST(trim(cells[1]) AS DOUBLE) * 86400000) AS BIGINT))
       WHEN regexp_matches(cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN strptime(cells[1], '%Y-%m-%d %H:%M:%S')
       ELSE error('unreadable sale date cell') END AS fecha_de_venta
FROM report_cells WHERE row_no > 1
"""

SALES_CONFORM_HOME_SQL = f"""
WITH {_DECODED}
SELECT message_id, attachment_no, row_no, fecha_de_venta, numero_de_venta, tipo_de_venta, cedula, nombre_del_asesor,
       operador, estado_final, segmento, cuenta
FROM decoded WHERE layout = 'home'
"""

SALES_CONFORM_MOBILE_SQL = f"""
WITH {_DECODED}
SELECT message_id, attachment_no, row_no, fecha_de_venta, numero_de_venta, tipo_de_venta, cedula, nombre_del_asesor,
       operador, estado_final, segmento
FROM decoded WHERE layout = 'mobile'
"""

MONTH_TO_DATE_FILTER_SQL = f"""
WITH {_DECODED}
SELECT * FROM decoded WHERE fecha_de_venta >= TIMESTAMP '2026-11-01 00:00:00'
"""

LOAD_STAMP_SQL = f"""
WITH {_DECODED}
SELECT *, TIMESTAMP '2026-11-25 20:00:00' AS upload_at FROM decoded
"""
