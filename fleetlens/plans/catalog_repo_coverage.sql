-- Catalog module names and manifest ids of managed repositories, matched exactly.
WITH m AS (
  SELECT r.repo_id FROM repos r
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
    AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
    AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
), man AS (
  SELECT DISTINCT repo_id,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files WHERE path = 'cuebox/manifest.json'
), ids AS (
  SELECT json_extract_string(man.text, '$.id') AS module, count(*) AS repos
  FROM m JOIN man ON man.repo_id = m.repo_id
  WHERE json_valid(man.text) AND json_type(man.text) = 'OBJECT' AND json_type(man.text, '$.id') = 'VARCHAR'
  GROUP BY 1
), cat AS (
  SELECT DISTINCT module_name AS module FROM known_modules
  WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name IS NOT NULL AND module_name <> ''
)
SELECT coalesce(cat.module, ids.module) AS module, cat.module IS NOT NULL AS in_catalog,
       coalesce(ids.repos, 0) AS repos
FROM cat FULL OUTER JOIN ids ON cat.module = ids.module
