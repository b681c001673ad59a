-- Synced templates absent or equal to no accepted variant, outside opted-out repositories.
WITH m AS (
  SELECT r.repo_id, r.name AS repo FROM repos r
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
    AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
    AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
    AND NOT EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id
                    AND f.path = '.github/.cuebox-manual-issue-templates')
), files AS (
  SELECT DISTINCT repo_id, path,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files
), t AS (SELECT * FROM file_templates WHERE kind = 'synced')
SELECT m.repo_id, m.repo, t.path,
       CASE WHEN NOT EXISTS (SELECT 1 FROM files f WHERE f.repo_id = m.repo_id AND f.path = t.path)
            THEN 'create' ELSE 'update' END AS action,
       t.accepted[1] AS new_content
FROM m CROSS JOIN t
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.repo_id = m.repo_id AND f.path = t.path
                  AND f.text IS NOT NULL AND list_contains(t.accepted, f.text))
