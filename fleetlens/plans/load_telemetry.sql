-- Per telemetry table: rows read, accepted, quarantined (a needed column null) and repeated accepted rows.
WITH i AS (SELECT *, install_id IS NOT NULL AND app_name IS NOT NULL AS ok FROM installs),
k AS (SELECT *, id IS NOT NULL AND module_type IS NOT NULL AS ok FROM known_modules),
m AS (SELECT *, module_id IS NOT NULL AND user_id IS NOT NULL AND last_seen IS NOT NULL AS ok FROM module_last_seen),
s AS (SELECT *, id IS NOT NULL AND last_seen IS NOT NULL AS ok FROM surface_last_seen)
SELECT 'installs' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE ok) AS rows_accepted,
       count(*) FILTER (WHERE NOT ok) AS rows_quarantined,
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT * FROM i WHERE ok)) AS rows_repeated
FROM i
UNION ALL
SELECT 'known_modules', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok),
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT * FROM k WHERE ok)) FROM k
UNION ALL
SELECT 'module_last_seen', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok),
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m WHERE ok)) FROM m
UNION ALL
SELECT 'surface_last_seen', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok),
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s WHERE ok)) FROM s
