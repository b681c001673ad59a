-- Distinct contents of each synced template in managed repositories, with its accepted position.
WITH m AS (
  SELECT r.repo_id FROM repos r
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
    AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
    AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
), f AS (
  SELECT DISTINCT repo_id, path,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files
), g AS (
  SELECT f.path, f.text AS content, count(DISTINCT f.repo_id) AS repos
  FROM f JOIN m ON m.repo_id = f.repo_id
  JOIN file_templates t ON t.path = f.path AND t.kind = 'synced'
  GROUP BY f.path, f.text
)
SELECT g.path, g.content, g.repos,
       CAST(CASE WHEN coalesce(list_position(t.accepted, g.content), 0) > 0
                 THEN list_position(t.accepted, g.content) - 1 END AS INTEGER) AS accepted_index
FROM g JOIN file_templates t ON t.path = g.path
