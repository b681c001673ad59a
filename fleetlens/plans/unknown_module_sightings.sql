-- Sightings of module ids missing from the catalog, per id.
SELECT module_id, count(*) AS rows, count(DISTINCT user_id) AS users, max(last_seen) AS last_seen
FROM module_last_seen s WHERE NOT EXISTS (SELECT 1 FROM known_modules k WHERE k.id = s.module_id)
GROUP BY module_id
