-- Managed repositories per manifest runtime.type and runtime.apiVersion.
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
), d AS (
  SELECT m.repo_id, CASE WHEN json_valid(man.text) AND json_type(man.text) = 'OBJECT' THEN man.text END AS doc
  FROM m LEFT JOIN man ON man.repo_id = m.repo_id
)
SELECT CASE WHEN json_type(doc, '$.runtime.type') = 'VARCHAR' THEN json_extract_string(doc, '$.runtime.type') END AS runtime_type,
       CASE WHEN json_type(doc, '$.runtime.apiVersion') = 'VARCHAR' THEN json_extract_string(doc, '$.runtime.apiVersion') END AS api_version,
       count(*) AS repos
FROM d GROUP BY ALL
