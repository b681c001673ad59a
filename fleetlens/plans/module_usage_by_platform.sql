-- Distinct installations per unversioned connection module and platform, 30 days to 2026-03-01.
WITH m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
)
SELECT m.module_name AS module, i.os_platform AS platform, count(DISTINCT s.user_id) AS users
FROM module_last_seen s JOIN m ON m.id = s.module_id JOIN installs i ON i.install_id = s.user_id
WHERE s.last_seen >= TIMESTAMP '2026-01-30 00:00:00'
GROUP BY 1, 2
