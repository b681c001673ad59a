-- Per repository: open bot requests, how many are safe to merge, oldest creation, latest update.
WITH c AS (
  SELECT DISTINCT pr_id, title, user_login, created_at, updated_at,
         regexp_extract(repository_url, '[^/]*$', 0) AS repo
  FROM pull_requests
  WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'cuebox-hq'
    AND lower(user_login) = 'dependabot[bot]'
), v AS (
  SELECT *,
    CASE WHEN regexp_matches(lower(title), 'bump (.+) (\d.+) to (\d.+)')
         THEN regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 2), '^\s+|\s+$', '', 'g') END AS a,
    CASE WHEN regexp_matches(lower(title), 'bump (.+) (\d.+) to (\d.+)')
         THEN regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 3), '^\s+|\s+$', '', 'g') END AS b
  FROM c
), s AS (
  SELECT *,
    user_login = 'dependabot[bot]'
    AND (starts_with(repo, 'cuebox-module-') OR starts_with(repo, 'cuebox-surface-'))
    AND NOT contains(lower(title), '@cuebox-module/base')
    AND NOT contains(lower(title), '@cuebox-surface/base')
    AND coalesce(regexp_matches(a, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$'), false)
    AND coalesce(regexp_matches(b, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$'), false)
    AND split_part(a, '.', 1) = split_part(b, '.', 1)
    AND (split_part(a, '.', 1) <> '0' OR split_part(a, '.', 2) = split_part(b, '.', 2)) AS safe
  FROM v
)
SELECT repo, count(*) AS open_prs, count(*) FILTER (WHERE safe) AS compatible_prs,
       min(created_at) AS oldest_created_at, max(updated_at) AS latest_updated_at
FROM s GROUP BY repo
