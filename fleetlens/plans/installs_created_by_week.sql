-- New 'cuebox' installations per Monday-started week and platform.
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, os_platform AS platform, count(*) AS installs
FROM installs WHERE app_name = 'cuebox' GROUP BY 1, 2
