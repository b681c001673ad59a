-- Active 'cuebox' rows (30 days) per platform and arch, with the arch's share of the platform.
WITH c AS (
  SELECT os_platform AS platform, os_arch AS arch, count(*) AS user_count FROM installs
  WHERE app_name = 'cuebox' AND updated_at >= TIMESTAMP '2026-01-30 00:00:00'
  GROUP BY os_platform, os_arch
)
SELECT platform, arch, user_count, user_count / sum(user_count) OVER (PARTITION BY platform) AS share FROM c
