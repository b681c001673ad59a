-- Unarchived cuebox-hq module or surface repositories holding a manifest.
SELECT r.repo_id, r.name AS repo, r.default_branch FROM repos r
WHERE r.owner = 'cuebox-hq' AND NOT r.archived
  AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
  AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
