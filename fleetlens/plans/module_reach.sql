-- Each unversioned connection module's share of installations using any such module, per period.
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
), catalog AS (SELECT DISTINCT module_name FROM m),
s AS (SELECT m.module_name, s.user_id, s.last_seen FROM module_last_seen s JOIN m ON s.module_id = m.id),
counts AS (
  SELECT p.type, s.module_name, count(DISTINCT s.user_id) AS n FROM s JOIN p ON s.last_seen >= p.since
  GROUP BY p.type, s.module_name
), totals AS (
  SELECT p.type, (SELECT count(DISTINCT user_id) FROM s WHERE s.last_seen >= p.since) AS module_users FROM p
)
SELECT p.type, c.module_name AS module, coalesce(counts.n, 0) AS user_count, t.module_users,
       CASE WHEN t.module_users > 0 THEN coalesce(counts.n, 0) / t.module_users ELSE 0.0 END AS reach
FROM catalog c CROSS JOIN p
JOIN totals t ON t.type = p.type
LEFT JOIN counts ON counts.type = p.type AND counts.module_name = c.module_name
