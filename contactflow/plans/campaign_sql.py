"""Reference SQL (DuckDB dialect) for the jobs that join leads, sales and activity. Run date
2026-11-25, sold-phone period from 2026-11-01."""

from contactflow.plans.activity_sql import _ATTEMPTS
from contactflow.plans.contact_base_sql import ELIGIBILITY_REFRESH_SQL
from contactflow.plans.leads_sql import _INTAKE
from contactflow.plans.sales_sql import _REFRESHED

_SALE_PHONES = r"""
sale_phones AS (
  SELECT DISTINCT numero_de_venta, d AS phone
  FROM (SELECT numero_de_venta, CASE WHEN regexp_matches(phone, '^[0-9]+\.0$') THEN regexp_extract(phone, '^([0-9]+)\.0$', 1)
                                     ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS d FROM purchase_phones)
  WHERE regexp_matches(d, '^(60[0-9]{8}|3[0-9]{9})$') AND numero_de_venta IS NOT NULL
)"""

_SOLD = _SALE_PHONES + r""",
sold AS (
  SELECT CASE WHEN campaign IS NOT DISTINCT FROM 'HOGAR' THEN 'ventas_hog' WHEN tipo_de_venta = 'PORTABILIDAD' THEN 'ventas_port'
              WHEN tipo_de_venta = 'MIGRACION' THEN 'ventas_mig' ELSE 'ventas_other' END AS list_name,
         phone, bool_or(COALESCE(fecha_de_venta >= TIMESTAMP '2026-11-01 00:00:00', false)) AS in_period
  FROM refreshed JOIN sale_phones USING (numero_de_venta) GROUP BY 1, 2
)"""

SOLD_PHONE_LISTS_SQL = f"WITH {_REFRESHED}, {_SOLD} SELECT * FROM sold"

SALE_ATTRIBUTION_SQL = f"""
WITH {_REFRESHED}, {_SALE_PHONES}, {_ATTEMPTS},
sales AS (
  SELECT campaign, numero_de_venta, MAX(fecha_de_venta) AS sold_at FROM refreshed
  WHERE numero_de_venta IS NOT NULL AND fecha_de_venta IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT s.campaign, s.numero_de_venta, a.ts, a.source,
         row_number() OVER (PARTITION BY s.campaign, s.numero_de_venta ORDER BY a.ts DESC, a.source) AS rn
  FROM sales s JOIN sale_phones p USING (numero_de_venta) JOIN attempts a ON a.phone = p.phone
  WHERE a.is_contact AND a.ts <= s.sold_at
)
SELECT s.campaign, s.numero_de_venta, s.sold_at, r.ts AS contact_ts, r.source AS channel
FROM sales s LEFT JOIN ranked r
  ON s.campaign IS NOT DISTINCT FROM r.campaign AND s.numero_de_venta = r.numero_de_venta AND r.rn = 1
"""

LEAD_FUNNEL_SQL = f"""
WITH {_REFRESHED}, {_SOLD}, {_ATTEMPTS}, {_INTAKE},
touched AS (
  SELECT phone, bool_or(is_contact) AS reached FROM attempts WHERE phone IS NOT NULL AND ts IS NOT NULL GROUP BY phone
),
flags AS (
  SELECT i.source_file, i.phone IN (SELECT phone FROM touched) AS attempted,
         i.phone IN (SELECT phone FROM touched WHERE reached) AS contacted, i.phone IN (SELECT phone FROM sold) AS sold
  FROM intake i
)
SELECT source_file, COUNT(*) AS phones, COUNT(*) FILTER (WHERE attempted) AS attempted,
       COUNT(*) FILTER (WHERE contacted) AS contacted, COUNT(*) FILTER (WHERE sold) AS sold,
       CASE WHEN COUNT(*) FILTER (WHERE attempted) > 0
            THEN COUNT(*) FILTER (WHERE contacted) / COUNT(*) FILTER (WHERE attempted) END AS contact_rate,
       COUNT(*) FILTER (WHERE sold) / COUNT(*) AS sale_rate
FROM flags GROUP BY source_file
"""

OWNER_SUPPRESSION_GAPS_SQL = f"""
WITH eligible AS ({ELIGIBILITY_REFRESH_SQL}), {_INTAKE},
owned AS (
  SELECT DISTINCT phone, NULLIF(regexp_replace(trim(numeroidentificacion), '\\.0$', ''), '') AS ident
  FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx')
),
flagged AS (
  SELECT o.ident, s.list_name FROM owned o JOIN suppression_entries s ON s.phone = o.phone
  WHERE o.ident IS NOT NULL AND (starts_with(s.list_name, 'ventas_') OR s.list_name = 'blacklist')
)
SELECT o.phone, COUNT(DISTINCT f.ident) AS owners, list_sort(list(DISTINCT f.list_name)) AS lists
FROM owned o JOIN flagged f ON f.ident = o.ident
WHERE o.phone IN (SELECT phone FROM eligible WHERE apto = 1)
GROUP BY o.phone
"""
