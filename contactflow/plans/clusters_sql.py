"""Reference SQL (DuckDB dialect) for identity clusters: a recursive reachability walk, fine
for test-sized inputs (it enumerates every reachable pair)."""

from contactflow.plans.leads_sql import _NORMALIZED

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NORMALIZED},
rp AS (
  SELECT DISTINCT source_file, source_row, phone,
         NULLIF(regexp_replace(trim(numeroidentificacion), '\\.0$', ''), '') AS ident
  FROM norm WHERE phone <> '' AND ends_with(source_file, '.xlsx')
),
edges AS (
  SELECT DISTINCT x.phone AS a, y.phone AS b FROM rp x JOIN rp y
    ON (x.source_file = y.source_file AND x.source_row = y.source_row) OR (x.ident = y.ident)
),
walk(phone, reach) AS (
  SELECT DISTINCT phone, phone FROM rp
  UNION
  SELECT w.phone, e.b FROM walk w JOIN edges e ON w.reach = e.a
),
lab AS (SELECT phone, MIN(reach) AS cluster_id FROM walk GROUP BY phone),
sizes AS (SELECT cluster_id, COUNT(*) AS n FROM lab GROUP BY cluster_id),
ids AS (
  SELECT l.cluster_id, COUNT(DISTINCT r.ident) AS n FROM rp r JOIN lab l ON r.phone = l.phone GROUP BY l.cluster_id
)
SELECT l.phone, l.cluster_id, CAST(s.n AS BIGINT) AS cluster_phones, CAST(COALESCE(i.n, 0) AS BIGINT) AS cluster_ids
FROM lab l JOIN sizes s ON l.cluster_id = s.cluster_id LEFT JOIN ids i ON l.cluster_id = i.cluster_id
"""
