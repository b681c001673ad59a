-- Distinct installations per unversioned connection module and normalised app version, 30 days.
WITH m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
), v AS (
  SELECT i.install_id,
         coalesce(
           a.version,
           CASE WHEN regexp_matches(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)')
                 AND (starts_with(regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '3.')
                   OR starts_with(regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '4.')
                   OR starts_with(regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '5.')
                   OR starts_with(regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '6.'))
                THEN CASE WHEN contains(regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '-')
                          THEN regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1)
                          ELSE regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1) || '-stable' END
           END,
           CASE WHEN regexp_matches(i.app_build, '(?s)^(\d+).(\d+).(\d+)')
                THEN regexp_extract(i.app_build, '(?s)^(\d+).(\d+).(\d+)', 0) END,
           'other') AS version
  FROM installs i LEFT JOIN build_aliases a ON i.app_build = a.app_build
)
SELECT m.module_name AS module, v.version, count(DISTINCT s.user_id) AS users
FROM module_last_seen s JOIN m ON m.id = s.module_id JOIN v ON v.install_id = s.user_id
WHERE s.last_seen >= TIMESTAMP '2026-01-30 00:00:00'
GROUP BY 1, 2
