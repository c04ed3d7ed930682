"""Reference SQL (DuckDB dialect) for the lead jobs over the `lead_rows`, `contact_base` and
`suppression_entries` views. Run date 2026-11-25."""

from contactflow.settings import LEAD_ATTRIBUTES, LEAD_PHONE_SLOTS

_ATTRS = ", ".join(LEAD_ATTRIBUTES)

_CELLS = "\nUNION ALL\n".join(
    f"SELECT source_file, source_row, {i} AS slot_no, '{s}' AS slot, {s} AS raw, {_ATTRS} FROM lead_rows"
    for i, s in enumerate(LEAD_PHONE_SLOTS))

_NORMALIZED = f"""
cells AS ({_CELLS}),
norm AS (
  SELECT *, CASE WHEN regexp_matches(d, '^(60[0-9]{{8}}|3[0-9]{{9}})$') THEN d ELSE '' END AS phone
  FROM (SELECT *, CASE WHEN regexp_matches(raw, '^[0-9]+\\.0$') THEN regexp_extract(raw, '^([0-9]+)\\.0$', 1)
                       ELSE regexp_replace(raw, '[^0-9]', '', 'g') END AS d
        FROM cells WHERE raw IS NOT NULL)
)"""

_INTAKE = f"""{_NORMALIZED},
intake AS (
  SELECT source_file, source_row, slot, {_ATTRS}, phone, DATE '2026-11-25' AS upload_date
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, phone ORDER BY slot_no, source_row) AS rn
        FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx'))
  WHERE rn = 1
)"""

PHONE_NORMALIZE_SQL = f"""
WITH {_NORMALIZED}
SELECT source_file, source_row, slot, raw, phone FROM norm
"""

LEAD_INTAKE_SQL = f"""
WITH {_INTAKE}
SELECT * FROM intake
"""

LEAD_PHONE_QUALITY_SQL = f"""
WITH {_NORMALIZED},
files AS (SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows FROM lead_rows GROUP BY source_file),
q AS (
  SELECT source_file, COUNT(*) AS cells,
         COUNT(*) FILTER (WHERE starts_with(phone, '3')) AS mobile,
         COUNT(*) FILTER (WHERE starts_with(phone, '60')) AS landline,
         COUNT(DISTINCT phone) FILTER (WHERE phone <> '') AS distinct_phones
  FROM norm GROUP BY source_file
)
SELECT f.source_file, f.rows, CAST(COALESCE(q.cells, 0) AS BIGINT) AS cells,
       CAST(COALESCE(q.mobile, 0) AS BIGINT) AS mobile, CAST(COALESCE(q.landline, 0) AS BIGINT) AS landline,
       CAST(COALESCE(q.cells - q.mobile - q.landline, 0) AS BIGINT) AS rejected,
       CAST(COALESCE(q.distinct_phones, 0) AS BIGINT) AS distinct_phones,
       ends_with(f.source_file, '.xlsx') AS included
FROM files f LEFT JOIN q ON f.source_file = q.source_file
"""

LEAD_BASE_OVERLAP_SQL = f"""
WITH {_INTAKE},
p AS (SELECT DISTINCT source_file, phone FROM intake),
s AS (SELECT DISTINCT phone FROM suppression_entries WHERE phone IS NOT NULL)
SELECT p.source_file, CAST(COUNT(*) AS BIGINT) AS phones,
       CAST(COUNT(b.phone) AS BIGINT) AS in_base,
       CAST(COUNT(*) FILTER (WHERE b.apto = 1) AS BIGINT) AS eligible,
       CAST(COUNT(s.phone) AS BIGINT) AS suppressed,
       CAST(COUNT(*) FILTER (WHERE b.phone IS NULL) AS BIGINT) AS new_phones
FROM p LEFT JOIN contact_base b ON p.phone = b.phone LEFT JOIN s ON p.phone = s.phone
GROUP BY p.source_file
"""

LEAD_CROSS_FILE_DUPLICATES_SQL = f"""
WITH {_INTAKE},
multi AS (
  SELECT phone, CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files, MIN(source_file) AS first_file
  FROM intake GROUP BY phone HAVING COUNT(DISTINCT source_file) >= 2
),
holding AS (
  SELECT DISTINCT source_file, source_row, phone FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx')
)
SELECT m.phone, m.files, m.first_file, CAST(COUNT(*) AS BIGINT) AS rows_total
FROM multi m JOIN holding h ON m.phone = h.phone
GROUP BY m.phone, m.files, m.first_file
"""

LEAD_BASE_MERGE_SQL = f"""
WITH {_INTAKE},
new_phones AS (SELECT DISTINCT phone FROM intake WHERE phone NOT IN (SELECT phone FROM contact_base))
SELECT * FROM contact_base
UNION ALL
SELECT phone, NULL, 1, NULL, 0, 0, 0,
       0, 0, 0, NULL, NULL,
       0, 0, 0, NULL, NULL, NULL,
       0, 0, 0, NULL, NULL, NULL,
       0, 0, 0, NULL, NULL, NULL,
       0, 0, 0, NULL, NULL, NULL,
       0, 0, 0, NULL, NULL,
       0, 0, 0, 0.0, 0.0, NULL, NULL
FROM new_phones
"""

# Every pair of a version and a key delivered up to it, with the latest two deliveries.
LEAD_TABLE_HISTORY_SQL = f"""
WITH {_NORMALIZED.replace("FROM lead_rows", "FROM lead_deliveries").replace("SELECT source_file,", "SELECT run_ts, source_file,")},
runs AS (SELECT run_ts, CAST(row_number() OVER (ORDER BY run_ts) AS INTEGER) AS version
         FROM (SELECT DISTINCT run_ts FROM lead_deliveries)),
taken AS (
  SELECT version AS taken_in, source_file, source_row, slot, {_ATTRS}, phone, CAST(run_ts AS DATE) AS upload_date
  FROM (SELECT *, row_number() OVER (PARTITION BY run_ts, source_file, phone ORDER BY slot_no, source_row) AS rn
        FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx')) JOIN runs USING (run_ts)
  WHERE rn = 1
),
ranked AS (
  SELECT v.version, v.run_ts, t.*, row_number() OVER (PARTITION BY v.version, source_file, phone ORDER BY taken_in DESC) AS rn
  FROM runs v JOIN taken t ON t.taken_in <= v.version
)
SELECT n.version, n.run_ts,
       CASE WHEN n.taken_in < n.version THEN 'kept' WHEN o.phone IS NULL THEN 'added' ELSE 'overwritten' END AS action,
       CASE WHEN n.taken_in = n.version AND o.phone IS NOT NULL THEN list_filter([
         {", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END"
                    for c in sorted(("source_row", "slot", "upload_date", *LEAD_ATTRIBUTES)))}
       ], lambda x: x IS NOT NULL) ELSE [] END AS changed,
       n.source_file, n.source_row, n.slot, {", ".join(f"n.{c}" for c in LEAD_ATTRIBUTES)}, n.phone, n.upload_date
FROM ranked n LEFT JOIN ranked o
  ON o.version = n.version AND o.source_file = n.source_file AND o.phone = n.phone AND o.rn = 2
WHERE n.rn = 1
"""
