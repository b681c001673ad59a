-- Distinct installations per catalog name, type and version seen in the 30 days to 2026-03-01.
SELECT k.module_name, k.module_type, k.module_version, count(DISTINCT s.user_id) AS users
FROM module_last_seen s JOIN known_modules k ON k.id = s.module_id
WHERE s.last_seen >= TIMESTAMP '2026-01-30 00:00:00'
GROUP BY 1, 2, 3
