-- Every distinct build with its normalised version, the rule used and its row count.
WITH b AS (
  SELECT i.app_build, a.version AS alias, count(*) AS installs
  FROM installs i LEFT JOIN build_aliases a ON i.app_build = a.app_build
  GROUP BY i.app_build, a.version
), r AS (
  SELECT *,
    CASE WHEN regexp_matches(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)')
          AND (starts_with(regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '3.')
            OR starts_with(regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '4.')
            OR starts_with(regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '5.')
            OR starts_with(regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '6.'))
         THEN CASE WHEN contains(regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1), '-')
                   THEN regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1)
                   ELSE regexp_extract(app_build, '(?s)^(.+)\+(\d+)-stable-(.+)', 1) || '-stable' END
    END AS stable,
    CASE WHEN regexp_matches(app_build, '(?s)^(\d+).(\d+).(\d+)')
         THEN regexp_extract(app_build, '(?s)^(\d+).(\d+).(\d+)', 0) END AS prefix
  FROM b
)
SELECT app_build, coalesce(alias, stable, prefix, 'other') AS version,
       CASE WHEN alias IS NOT NULL THEN 'alias' WHEN stable IS NOT NULL THEN 'stable'
            WHEN prefix IS NOT NULL THEN 'prefix' ELSE 'other' END AS rule,
       installs
FROM r
