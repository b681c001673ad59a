-- Active 'cuebox' rows (30 days) per version and platform, with the platform's share of the version.
WITH v AS (
  SELECT i.os_platform AS platform,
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
  WHERE i.app_name = 'cuebox' AND i.updated_at >= TIMESTAMP '2026-01-30 00:00:00'
), c AS (SELECT version, platform, count(*) AS user_count FROM v GROUP BY version, platform)
SELECT version, platform, user_count,
       user_count / sum(user_count) OVER (PARTITION BY version) AS share
FROM c
