-- Root package-lock.json files of managed repositories, with the sha needed to delete them.
WITH m AS (
  SELECT r.repo_id, r.name AS repo FROM repos r
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
    AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
    AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
)
SELECT DISTINCT m.repo_id, m.repo, f.path, f.sha
FROM m JOIN repo_files f ON f.repo_id = m.repo_id AND f.path = 'package-lock.json'
