-- Pairs of unversioned connection modules sharing at least 20 installations in 30 days, with Jaccard.
WITH m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
), u AS (
  SELECT DISTINCT m.module_name AS module, s.user_id
  FROM module_last_seen s JOIN m ON m.id = s.module_id
  WHERE s.last_seen >= TIMESTAMP '2026-01-30 00:00:00'
), n AS (SELECT module, count(*) AS n FROM u GROUP BY module),
pairs AS (
  SELECT a.module AS module_a, b.module AS module_b, count(*) AS shared_users
  FROM u a JOIN u b ON a.user_id = b.user_id AND a.module < b.module
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT module_a, module_b, shared_users,
       shared_users / (na.n + nb.n - shared_users) AS jaccard
FROM pairs JOIN n na ON na.module = module_a JOIN n nb ON nb.module = module_b
