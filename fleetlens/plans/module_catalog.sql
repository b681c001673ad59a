-- Unversioned connection module names with the number of catalog ids carrying each.
SELECT module_name AS module, count(*) AS ids FROM known_modules
WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
GROUP BY module_name
