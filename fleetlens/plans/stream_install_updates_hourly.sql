-- Installation reports per event-time hour (updated_at) and raw platform.
SELECT date_trunc('hour', updated_at) AS window_start, os_platform AS platform, count(*) AS installs
FROM installs WHERE updated_at IS NOT NULL GROUP BY 1, 2
