-- Top 50 unversioned connection modules per period by distinct installations; ties share a rank.
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
), catalog AS (SELECT DISTINCT module_name FROM m),
counts AS (
  SELECT p.type, m.module_name, count(DISTINCT s.user_id) AS n
  FROM module_last_seen s JOIN m ON s.module_id = m.id JOIN p ON s.last_seen >= p.since
  GROUP BY p.type, m.module_name
), u AS (
  SELECT p.type, c.module_name AS module, coalesce(counts.n, 0) AS user_count
  FROM catalog c CROSS JOIN p
  LEFT JOIN counts ON counts.type = p.type AND counts.module_name = c.module_name
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY type ORDER BY user_count DESC) AS INTEGER) AS rank FROM u)
SELECT type, module, user_count, rank FROM r WHERE rank <= 50
