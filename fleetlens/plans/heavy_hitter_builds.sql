-- Builds on at least 1% of 'cuebox' installations active in the 30 days to 2026-03-01.
WITH a AS (SELECT app_build FROM installs WHERE app_name = 'cuebox' AND updated_at >= TIMESTAMP '2026-01-30 00:00:00'),
c AS (SELECT app_build, count(*) AS installs FROM a GROUP BY app_build)
SELECT app_build, installs, installs / (SELECT count(*) FROM a) AS share FROM c
WHERE installs / (SELECT count(*) FROM a) >= 0.01
