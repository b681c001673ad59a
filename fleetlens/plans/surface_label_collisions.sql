-- Stored 128-code-point labels shared by several distinct surface descriptions.
WITH d AS (SELECT DISTINCT surface_description FROM surface_last_seen WHERE surface_description IS NOT NULL)
SELECT substring(surface_description, 1, 128) AS label, count(*) AS variants,
       list_sort(list(surface_description)) AS descriptions
FROM d GROUP BY 1 HAVING count(*) >= 2
