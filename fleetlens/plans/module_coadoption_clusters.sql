-- Connected components of unversioned connection modules linked by at least 50 shared installations (30 days).
WITH RECURSIVE m AS (
  SELECT id, module_name FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
), nodes AS (SELECT DISTINCT module_name AS node FROM m),
u AS (
  SELECT DISTINCT m.module_name AS module, s.user_id
  FROM module_last_seen s JOIN m ON m.id = s.module_id
  WHERE s.last_seen >= TIMESTAMP '2026-01-30 00:00:00'
), edges AS (
  SELECT a.module AS src, b.module AS dst
  FROM u a JOIN u b ON a.user_id = b.user_id AND a.module < b.module
  GROUP BY 1, 2 HAVING count(*) >= 50
), both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN both_ways e ON e.src = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS module, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
