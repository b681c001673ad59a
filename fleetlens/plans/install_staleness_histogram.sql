-- 'cuebox' installations per platform and whole days from their last report date to 2026-03-01.
SELECT os_platform AS platform, CAST(DATE '2026-03-01' - CAST(updated_at AS DATE) AS INTEGER) AS age_days,
       count(*) AS installs
FROM installs WHERE app_name = 'cuebox' AND updated_at IS NOT NULL GROUP BY 1, 2
