-- package.json pins of yarn 4 below 4.10.0 in managed repositories, first pin raised to 4.13.0.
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
), v AS (
  SELECT m.repo_id, m.repo, pkg.text,
         regexp_extract(pkg.text, '"packageManager"\s*:\s*"yarn@(\d+\.\d+\.\d+)[^"]*"', 1) AS version
  FROM m JOIN pkg ON pkg.repo_id = m.repo_id
  WHERE regexp_matches(pkg.text, '"packageManager"\s*:\s*"yarn@(\d+\.\d+\.\d+)[^"]*"')
)
SELECT repo_id, repo, version AS current_version, '4.13.0' AS target_version,
       regexp_replace(text, '"packageManager"\s*:\s*"yarn@(\d+\.\d+\.\d+)[^"]*"',
                      '"packageManager": "yarn@4.13.0"') AS new_content
FROM v
WHERE regexp_matches(version, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)$')
  AND CAST(split_part(version, '.', 1) AS BIGINT) = 4
  AND [CAST(split_part(version, '.', 1) AS BIGINT), CAST(split_part(version, '.', 2) AS BIGINT),
       CAST(split_part(version, '.', 3) AS BIGINT)] < [4, 10, 0]
