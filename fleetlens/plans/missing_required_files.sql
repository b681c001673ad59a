-- Required template paths absent from managed repositories, with the content to create.
WITH m AS (
  SELECT r.repo_id, r.name AS repo FROM repos r
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
    AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
    AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
)
SELECT m.repo_id, m.repo, t.path, t.accepted[1] AS content
FROM m CROSS JOIN (SELECT * FROM file_templates WHERE kind = 'required') t
WHERE NOT EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = m.repo_id AND f.path = t.path)
