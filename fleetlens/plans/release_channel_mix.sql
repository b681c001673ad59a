-- Active 'cuebox' installations per period, platform and release channel (as_of 2026-03-01).
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), c AS (
  SELECT i.updated_at, i.os_platform AS platform,
         CASE WHEN a.version IS NOT NULL THEN 'legacy'
              WHEN regexp_matches(i.app_build, '(?s)^(.+)\+(\d+)-(stable|beta|main)-(.+)')
              THEN regexp_extract(i.app_build, '(?s)^(.+)\+(\d+)-(stable|beta|main)-(.+)', 3)
              ELSE 'other' END AS channel
  FROM installs i LEFT JOIN build_aliases a ON i.app_build = a.app_build
  WHERE i.app_name = 'cuebox'
)
SELECT p.type, platform, channel, count(*) AS user_count
FROM c JOIN p ON c.updated_at >= p.since
GROUP BY p.type, platform, channel
