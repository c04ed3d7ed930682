r"""Reference SQL (DuckDB dialect) for the mailbox and sales jobs over the `mail_messages`,
`mail_routes`, `report_cells` and `sales_loaded` views. Run date 2026-11-25, load time
2026-11-25 20:00:00, month start 2026-11-01."""

_ROUTED = r"""
addr AS (
  SELECT DISTINCT campaign, lower(trim(part)) AS address
  FROM (SELECT campaign, unnest(string_split(senders, ';')) AS part FROM mail_routes)
  WHERE lower(trim(part)) <> ''
),
today AS (
  SELECT * FROM mail_messages
  WHERE received_ts >= TIMESTAMP '2026-11-25 00:00:00' AND received_ts < TIMESTAMP '2026-11-26 00:00:00'
),
routed AS (
  SELECT m.message_id, a.campaign, m.sender, m.received_ts, m.attachments
  FROM today m JOIN addr a ON lower(m.sender) = a.address
)"""

_PICKED = _ROUTED + r""",
atts AS (
  SELECT campaign, message_id, received_ts, CAST(i AS INTEGER) AS attachment_no, attachments[i].file_name AS file_name
  FROM (SELECT *, unnest(range(1, len(attachments) + 1)) AS i FROM routed)
),
kept AS (
  SELECT *, regexp_extract(file_name, '(\.[^.]*)$', 1) AS ext FROM atts
  WHERE lower(regexp_extract(file_name, '(\.[^.]*)$', 1)) = '.xlsx'
),
picked AS (
  SELECT campaign, message_id, attachment_no, file_name, received_ts,
         CAST(row_number() OVER (ORDER BY received_ts, message_id, campaign, attachment_no) AS BIGINT) AS seq, ext
  FROM kept
)"""

_DECODED = r"""
hdr AS (
  SELECT message_id, attachment_no, bool_or(cells[4] = 'CEDULA ASESOR') AS mobile
  FROM report_cells WHERE row_no = 1 GROUP BY message_id, attachment_no
),
drows AS (
  SELECT c.*, CASE WHEN h.mobile THEN 'mobile' ELSE 'home' END AS layout
  FROM report_cells c LEFT JOIN hdr h ON c.message_id = h.message_id AND c.attachment_no = h.attachment_no
  WHERE c.row_no > 1
),
decoded AS (
  SELECT message_id, attachment_no, row_no, layout,
    CASE WHEN cells[1] IS NULL OR trim(cells[1]) = '' THEN NULL
         WHEN regexp_matches(cells[1], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           THEN TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(CAST(trim(cells[1]) AS DOUBLE) * 86400000) AS BIGINT))
         WHEN regexp_matches(cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN strptime(cells[1], '%Y-%m-%d %H:%M:%S')
         ELSE error('unreadable sale date cell') END AS fecha_de_venta,
    cells[2] AS numero_de_venta, cells[3] AS tipo_de_venta, cells[4] AS cedula, cells[5] AS nombre_del_asesor,
    cells[6] AS operador, cells[7] AS estado_final, cells[8] AS segmento,
    CASE WHEN layout = 'home' THEN cells[9] END AS cuenta
  FROM drows
)"""

_WINNERS = _PICKED + "," + _DECODED + r""",
sizes AS (
  SELECT message_id, attachment_no, COUNT(*) AS data_rows,
         COUNT(*) FILTER (WHERE fecha_de_venta >= TIMESTAMP '2026-11-01 00:00:00') AS month_rows
  FROM decoded GROUP BY message_id, attachment_no
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.campaign, p.message_id, p.attachment_no, p.received_ts, s.data_rows, s.month_rows,
           row_number() OVER (PARTITION BY p.campaign ORDER BY p.received_ts DESC, p.message_id DESC, p.attachment_no DESC) AS rn
    FROM picked p JOIN sizes s ON p.message_id = s.message_id AND p.attachment_no = s.attachment_no
    WHERE s.data_rows >= 1)
  WHERE rn = 1
)"""

_REFRESHED = _WINNERS + r""",
month_rows AS (
  SELECT w.campaign, d.fecha_de_venta, d.numero_de_venta, d.tipo_de_venta, d.cedula, d.nombre_del_asesor,
         d.operador, d.estado_final, d.segmento, CASE WHEN w.campaign = 'MOVIL' THEN NULL ELSE d.cuenta END AS cuenta,
         TIMESTAMP '2026-11-25 20:00:00' AS upload_at
  FROM winners w JOIN decoded d ON w.message_id = d.message_id AND w.attachment_no = d.attachment_no
  WHERE d.fecha_de_venta >= TIMESTAMP '2026-11-01 00:00:00'
),
refreshed AS (
  SELECT * FROM sales_loaded
  WHERE campaign NOT IN (SELECT campaign FROM winners) OR fecha_de_venta IS NULL
        OR fecha_de_venta < TIMESTAMP '2026-11-01 00:00:00'
  UNION ALL
  SELECT * FROM month_rows
)"""

_BATCH = _PICKED + "," + _DECODED + r""",
batch AS (
  SELECT p.campaign, d.fecha_de_venta, d.numero_de_venta, d.tipo_de_venta, d.cedula, d.nombre_del_asesor,
         d.operador, d.estado_final, d.segmento, d.cuenta, TIMESTAMP '2026-11-25 20:00:00' AS upload_at,
         p.received_ts, d.message_id, d.attachment_no, d.row_no
  FROM picked p JOIN decoded d ON p.message_id = d.message_id AND p.attachment_no = d.attachment_no
),
last_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign, numero_de_venta
                                 ORDER BY received_ts DESC, message_id DESC, attachment_no DESC, row_no DESC) AS rn
    FROM batch WHERE numero_de_venta IS NOT NULL)
  WHERE rn = 1
)"""

_SALES_COLS = ("campaign, fecha_de_venta, numero_de_venta, tipo_de_venta, cedula, nombre_del_asesor, operador, "
               "estado_final, segmento, cuenta, upload_at")

MAIL_ROUTE_SQL = f"""
WITH {_ROUTED}
SELECT message_id, campaign, sender, received_ts FROM routed
"""

ATTACHMENT_INTAKE_SQL = f"""
WITH {_PICKED}
SELECT campaign, message_id, attachment_no, file_name, seq,
       regexp_replace(file_name, '\\.[^.]*$', '') || '_' || CAST(seq AS VARCHAR) || ext AS saved_name
FROM picked
"""

REPORTING_CALENDAR_SQL = """
SELECT run_date, CAST(date_trunc('month', run_date) AS DATE) AS month_start,
       CAST(date_diff('day', CAST(date_trunc('month', run_date) AS DATE), run_date) AS INTEGER) AS count_days,
       CAST(run_date - INTERVAL 14 DAY AS TIMESTAMP) AS window_start,
       CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       strftime(run_date - INTERVAL 14 DAY, '%Y%m') AS periodo
FROM (SELECT DISTINCT CAST(received_ts AS DATE) AS run_date FROM mail_messages)
"""

MAIL_INTAKE_AUDIT_SQL = f"""
WITH {_ROUTED},
per AS (SELECT message_id, list_sort(list(DISTINCT campaign)) AS campaigns FROM routed GROUP BY message_id),
counts AS (
  SELECT message_id, sender, CAST(len(attachments) AS INTEGER) AS attachments,
         CAST(len(list_filter(attachments, lambda a: lower(regexp_extract(a.file_name, '(\\.[^.]*)$', 1)) = '.xlsx')) AS INTEGER) AS workbooks
  FROM today
)
SELECT c.message_id, c.sender, COALESCE(p.campaigns, []) AS campaigns, c.attachments, c.workbooks,
       CAST(c.workbooks * len(COALESCE(p.campaigns, [])) AS INTEGER) AS kept,
       CAST(c.attachments - c.workbooks AS INTEGER) AS skipped
FROM counts c LEFT JOIN per p ON c.message_id = p.message_id
"""

SALES_REPORT_DECODE_SQL = f"""
WITH {_DECODED}
SELECT * FROM decoded
"""

LATEST_REPORT_PER_CAMPAIGN_SQL = f"""
WITH {_WINNERS}
SELECT campaign, message_id, attachment_no, received_ts, CAST(data_rows AS BIGINT) AS data_rows,
       CAST(month_rows AS BIGINT) AS month_rows
FROM winners
"""

SALES_REFRESH_SQL = f"""
WITH {_REFRESHED}
SELECT * FROM refreshed
"""

SALES_UPSERT_SQL = f"""
WITH {_BATCH}
SELECT * FROM sales_loaded t
WHERE t.numero_de_venta IS NULL OR NOT EXISTS (
  SELECT 1 FROM last_rows l WHERE l.campaign = t.campaign AND l.numero_de_venta = t.numero_de_venta)
UNION ALL SELECT {_SALES_COLS} FROM last_rows
UNION ALL SELECT {_SALES_COLS} FROM batch WHERE numero_de_venta IS NULL
"""

SALES_RELOAD_SQL = f"""
WITH {_BATCH}
SELECT {_SALES_COLS} FROM last_rows
UNION ALL SELECT {_SALES_COLS} FROM batch WHERE numero_de_venta IS NULL
"""

SALES_DAILY_TOTALS_SQL = f"""
WITH {_REFRESHED}
SELECT campaign, CAST(fecha_de_venta AS DATE) AS day, estado_final, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(COUNT(DISTINCT numero_de_venta) AS BIGINT) AS sale_numbers
FROM refreshed GROUP BY 1, 2, 3
"""

ADVISOR_MONTH_TO_DATE_SQL = f"""
WITH {_REFRESHED},
per AS (
  SELECT campaign, cedula, COUNT(*) AS sales, COUNT(*) FILTER (WHERE estado_final = 'APROBADA') AS approved,
         MAX(nombre_del_asesor) AS advisor_name
  FROM refreshed WHERE fecha_de_venta >= TIMESTAMP '2026-11-01 00:00:00' GROUP BY campaign, cedula
)
SELECT campaign, cedula, CAST(sales AS BIGINT) AS sales, CAST(approved AS BIGINT) AS approved, advisor_name,
       CAST(row_number() OVER (PARTITION BY campaign ORDER BY sales DESC, cedula ASC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

SALES_RECONCILIATION_SQL = f"""
WITH {_REFRESHED},
old_side AS (
  SELECT * FROM sales_loaded
  WHERE campaign IN (SELECT campaign FROM winners) AND fecha_de_venta >= TIMESTAMP '2026-11-01 00:00:00'
    AND numero_de_venta IS NOT NULL
),
new_side AS (SELECT * FROM month_rows WHERE numero_de_venta IS NOT NULL),
o AS (SELECT campaign, numero_de_venta, fecha_de_venta, tipo_de_venta, cedula, nombre_del_asesor, operador,
             estado_final, segmento, cuenta, COUNT(*) AS n FROM old_side GROUP BY ALL),
n AS (SELECT campaign, numero_de_venta, fecha_de_venta, tipo_de_venta, cedula, nombre_del_asesor, operador,
             estado_final, segmento, cuenta, COUNT(*) AS n FROM new_side GROUP BY ALL),
j AS (
  SELECT COALESCE(o.campaign, n.campaign) AS campaign, COALESCE(o.numero_de_venta, n.numero_de_venta) AS numero_de_venta,
         o.n AS old_n, n.n AS new_n
  FROM o FULL OUTER JOIN n
    ON o.campaign = n.campaign AND o.numero_de_venta = n.numero_de_venta
   AND o.fecha_de_venta IS NOT DISTINCT FROM n.fecha_de_venta AND o.tipo_de_venta IS NOT DISTINCT FROM n.tipo_de_venta
   AND o.cedula IS NOT DISTINCT FROM n.cedula AND o.nombre_del_asesor IS NOT DISTINCT FROM n.nombre_del_asesor
   AND o.operador IS NOT DISTINCT FROM n.operador AND o.estado_final IS NOT DISTINCT FROM n.estado_final
   AND o.segmento IS NOT DISTINCT FROM n.segmento AND o.cuenta IS NOT DISTINCT FROM n.cuenta
)
SELECT campaign, numero_de_venta,
       CASE WHEN COUNT(old_n) = 0 THEN 'added' WHEN COUNT(new_n) = 0 THEN 'removed'
            WHEN COUNT(*) FILTER (WHERE old_n IS NOT NULL AND new_n IS NOT NULL) = COUNT(old_n)
             AND COUNT(old_n) = COUNT(new_n) THEN 'same' ELSE 'changed' END AS status,
       CAST(COALESCE(SUM(old_n), 0) AS BIGINT) AS old_rows, CAST(COALESCE(SUM(new_n), 0) AS BIGINT) AS new_rows
FROM j GROUP BY campaign, numero_de_venta
"""
