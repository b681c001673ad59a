-- Distinct installations per calendar day of sighting and unversioned connection module.
WITH m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
)
SELECT CAST(s.last_seen AS DATE) AS day, m.module_name AS module, count(DISTINCT s.user_id) AS users
FROM module_last_seen s JOIN m ON m.id = s.module_id WHERE s.last_seen IS NOT NULL GROUP BY 1, 2
