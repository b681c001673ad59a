-- Final result of the streamed surface report: same as the batch report for 2026-03-01.
WITH p AS (
  SELECT * FROM (VALUES ('1day', TIMESTAMP '2026-02-28 00:00:00'),
                        ('7day', TIMESTAMP '2026-02-22 00:00:00'),
                        ('30day', TIMESTAMP '2026-01-30 00:00:00')) t(type, since)
), g AS (
  SELECT p.type, s.surface_description, count(DISTINCT s.id) AS n
  FROM surface_last_seen s JOIN p ON s.last_seen >= p.since
  GROUP BY p.type, s.surface_description
)
SELECT type, substring(surface_description, 1, 128) AS description, n AS count FROM g
