-- Active installations of 'cuebox' per period, three rows (as_of 2026-03-01).
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
)
SELECT p.type,
       (SELECT count(*) FROM installs WHERE app_name = 'cuebox' AND updated_at >= p.since) AS installs
FROM p
