-- Installations by the number of distinct unversioned connection modules they used in 30 days.
WITH m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
), u AS (
  SELECT s.user_id, count(DISTINCT m.module_name) AS modules
  FROM module_last_seen s JOIN m ON m.id = s.module_id
  WHERE s.last_seen >= TIMESTAMP '2026-01-30 00:00:00' GROUP BY s.user_id
)
SELECT modules, count(*) AS users FROM u GROUP BY modules
