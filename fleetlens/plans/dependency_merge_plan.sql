-- Safe bumps among the latest 100 candidates, with the merge method and its fallback.
WITH c AS (
  SELECT DISTINCT pr_id, number, title, html_url, user_login, updated_at,
         regexp_extract(repository_url, '[^/]*$', 0) AS repo
  FROM pull_requests
  WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'cuebox-hq'
    AND lower(user_login) = 'dependabot[bot]'
), page AS (
  SELECT * FROM c ORDER BY updated_at DESC, html_url ASC, pr_id ASC LIMIT 100
), s AS (
  SELECT * FROM page
  WHERE user_login = 'dependabot[bot]'
    AND (starts_with(repo, 'cuebox-module-') OR starts_with(repo, 'cuebox-surface-'))
    AND NOT contains(lower(title), '@cuebox-module/base')
    AND NOT contains(lower(title), '@cuebox-surface/base')
    AND regexp_matches(lower(title), 'bump (.+) (\d.+) to (\d.+)')
), v AS (
  SELECT pr_id, repo, number, html_url,
    regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 2), '^\s+|\s+$', '', 'g') AS a,
    regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 3), '^\s+|\s+$', '', 'g') AS b
  FROM s
)
SELECT pr_id, repo, number, html_url, a AS from_version, b AS to_version,
       'squash' AS method, 'merge' AS fallback
FROM v
WHERE regexp_matches(a, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$')
  AND regexp_matches(b, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$')
  AND split_part(a, '.', 1) = split_part(b, '.', 1)
  AND (split_part(a, '.', 1) <> '0' OR split_part(a, '.', 2) = split_part(b, '.', 2))
