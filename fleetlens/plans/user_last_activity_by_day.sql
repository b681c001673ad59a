-- Installations per calendar day of their latest module sighting.
WITH u AS (SELECT user_id, max(last_seen) AS last_active FROM module_last_seen GROUP BY user_id)
SELECT CAST(last_active AS DATE) AS day, count(*) AS users FROM u WHERE last_active IS NOT NULL GROUP BY 1
