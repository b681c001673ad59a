-- The stored snapshot of 2026-03-01: the six usage reports, dated.
SELECT DATE '2026-03-01' AS snapshot_date, * FROM (
SELECT 'users_by_version' AS report, type AS type, version AS key1, CAST(NULL AS VARCHAR) AS key2, user_count AS user_count FROM (
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), v AS (
  SELECT i.updated_at,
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
  WHERE i.app_name = 'cuebox'
)
SELECT p.type, version, count(*) AS user_count
FROM v JOIN p ON v.updated_at >= p.since
GROUP BY p.type, version
) AS users_by_version
UNION ALL
SELECT 'module_usage' AS report, type AS type, module AS key1, CAST(NULL AS VARCHAR) AS key2, user_count AS user_count FROM (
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
)
SELECT p.type, c.module_name AS module, coalesce(counts.n, 0) AS user_count
FROM catalog c CROSS JOIN p
LEFT JOIN counts ON counts.type = p.type AND counts.module_name = c.module_name
) AS module_usage
UNION ALL
SELECT 'users_by_platform' AS report, type AS type, platform AS key1, arch AS key2, user_count AS user_count FROM (
SELECT '1day' AS type, os_platform AS platform, os_arch AS arch, count(*) AS user_count
FROM installs WHERE app_name = 'cuebox' AND updated_at >= TIMESTAMP '2026-02-28 00:00:00'
GROUP BY os_platform, os_arch
UNION ALL
SELECT '7day', os_platform, os_arch, count(*)
FROM installs WHERE app_name = 'cuebox' AND updated_at >= TIMESTAMP '2026-02-22 00:00:00'
GROUP BY os_platform, os_arch
UNION ALL
SELECT '30day', os_platform, os_arch, count(*)
FROM installs WHERE app_name = 'cuebox' AND updated_at >= TIMESTAMP '2026-01-30 00:00:00'
GROUP BY os_platform, os_arch
) AS users_by_platform
UNION ALL
SELECT 'users_by_os_release' AS report, type AS type, platform AS key1, release_group AS key2, user_count AS user_count FROM (
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), g AS (
  SELECT updated_at, os_platform AS platform,
         CASE WHEN os_platform = 'linux' AND regexp_matches(os_release, '^(\d+\.\d+)')
              THEN regexp_extract(os_release, '^(\d+\.\d+)', 1)
              ELSE os_release END AS release_group
  FROM installs WHERE app_name = 'cuebox'
)
SELECT p.type, platform, release_group, count(*) AS user_count
FROM g JOIN p ON g.updated_at >= p.since
GROUP BY p.type, platform, release_group
) AS users_by_os_release
UNION ALL
SELECT 'surface_counts' AS report, type AS type, description AS key1, CAST(NULL AS VARCHAR) AS key2, count AS user_count FROM (
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), g AS (
  SELECT p.type, s.surface_description, count(DISTINCT s.id) AS n
  FROM surface_last_seen s JOIN p ON s.last_seen >= p.since
  GROUP BY p.type, s.surface_description
)
SELECT type, substring(surface_description, 1, 128) AS description, n AS count FROM g
) AS surface_counts
UNION ALL
SELECT 'surface_totals' AS report, 'total' AS type, description AS key1, CAST(NULL AS VARCHAR) AS key2, count AS user_count FROM (
SELECT substring(surface_description, 1, 128) AS description, count(DISTINCT id) AS count
FROM surface_last_seen GROUP BY surface_description
) AS surface_totals
) AS snapshot
