-- The @cuebox-module/base spec of each managed repository and the version inside it.
WITH m AS (
  SELECT r.repo_id, r.name AS repo FROM repos r
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
    AND (starts_with(r.name, 'cuebox-module-') OR starts_with(r.name, 'cuebox-surface-'))
    AND EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = r.repo_id AND f.path = 'cuebox/manifest.json')
), pkg AS (
  SELECT DISTINCT repo_id,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files WHERE path = 'package.json'
), s AS (
  SELECT m.repo_id, m.repo,
    CASE WHEN json_valid(pkg.text) AND json_type(pkg.text) = 'OBJECT' THEN coalesce(
      CASE WHEN json_type(pkg.text, '$.dependencies."@cuebox-module/base"') = 'VARCHAR'
           THEN json_extract_string(pkg.text, '$.dependencies."@cuebox-module/base"') END,
      CASE WHEN json_type(pkg.text, '$.devDependencies."@cuebox-module/base"') = 'VARCHAR'
           THEN json_extract_string(pkg.text, '$.devDependencies."@cuebox-module/base"') END) END AS base_spec
  FROM m LEFT JOIN pkg ON pkg.repo_id = m.repo_id
)
SELECT repo_id, repo, base_spec,
       CASE WHEN regexp_matches(base_spec, '\d+\.\d+\.\d+') THEN regexp_extract(base_spec, '\d+\.\d+\.\d+', 0) END AS base_version
FROM s
