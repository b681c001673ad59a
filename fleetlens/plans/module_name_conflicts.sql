-- Catalog names with several unversioned ids or several module types.
SELECT module_name,
       coalesce(list_sort(list(id) FILTER (WHERE module_version = '')), []) AS unversioned_ids,
       coalesce(list_sort(list(DISTINCT module_type) FILTER (WHERE module_type IS NOT NULL)), []) AS types
FROM known_modules WHERE module_name IS NOT NULL GROUP BY module_name
HAVING count(*) FILTER (WHERE module_version = '') > 1 OR count(DISTINCT module_type) > 1
