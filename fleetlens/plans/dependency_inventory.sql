-- Repositories per declared package, version spec and dependency kind (string specs only).
WITH pkg AS (
  SELECT DISTINCT repo_id,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files WHERE path = 'package.json'
), r AS (
  SELECT r.repo_id, pkg.text FROM repos r JOIN pkg ON pkg.repo_id = r.repo_id
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived AND json_valid(pkg.text) AND json_type(pkg.text) = 'OBJECT'
), e AS (
  SELECT r.repo_id, 'dependencies' AS dependency_type, d.key AS package, d.type AS t, d.value AS v
  FROM r, json_each(r.text, '$.dependencies') d
  WHERE json_type(r.text, '$.dependencies') = 'OBJECT'
  UNION ALL
  SELECT r.repo_id, 'devDependencies', d.key, d.type, d.value
  FROM r, json_each(r.text, '$.devDependencies') d
  WHERE json_type(r.text, '$.devDependencies') = 'OBJECT'
)
SELECT package, v ->> '$' AS version_spec, dependency_type, count(DISTINCT repo_id) AS repos
FROM e WHERE t = 'VARCHAR' GROUP BY package, v ->> '$', dependency_type
