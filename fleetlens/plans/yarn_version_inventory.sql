-- Repositories per packageManager value of the root package.json (unarchived cuebox-hq repositories).
WITH pkg AS (
  SELECT DISTINCT repo_id,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files WHERE path = 'package.json'
), r AS (
  SELECT r.repo_id, pkg.text FROM repos r JOIN pkg ON pkg.repo_id = r.repo_id
  WHERE r.owner = 'cuebox-hq' AND NOT r.archived
), v AS (
  SELECT repo_id,
    CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT'
              AND json_type(text, '$.packageManager') = 'VARCHAR'
         THEN json_extract_string(text, '$.packageManager') END AS package_manager
  FROM r
)
SELECT package_manager, count(DISTINCT repo_id) AS repos FROM v GROUP BY package_manager
