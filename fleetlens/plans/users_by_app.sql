-- Active installations per period and raw application name (as_of 2026-03-01).
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
)
SELECT p.type, app_name, count(*) AS user_count
FROM installs JOIN p ON installs.updated_at >= p.since
GROUP BY p.type, app_name
