-- Title versions and classification of every in-scope candidate.
WITH c AS (
  SELECT DISTINCT pr_id, number, title, user_login,
         regexp_extract(repository_url, '[^/]*$', 0) AS repo
  FROM pull_requests
  WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'cuebox-hq'
    AND lower(user_login) = 'dependabot[bot]'
), s AS (
  SELECT * FROM c
  WHERE user_login = 'dependabot[bot]'
    AND (starts_with(repo, 'cuebox-module-') OR starts_with(repo, 'cuebox-surface-'))
    AND NOT contains(lower(title), '@cuebox-module/base')
    AND NOT contains(lower(title), '@cuebox-surface/base')
), v AS (
  SELECT pr_id, repo, number,
    CASE WHEN regexp_matches(lower(title), 'bump (.+) (\d.+) to (\d.+)')
         THEN regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 2), '^\s+|\s+$', '', 'g') END AS a,
    CASE WHEN regexp_matches(lower(title), 'bump (.+) (\d.+) to (\d.+)')
         THEN regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 3), '^\s+|\s+$', '', 'g') END AS b
  FROM s
), p AS (
  SELECT *,
    regexp_matches(a, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$') AS va,
    regexp_matches(b, '^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$') AS vb,
    split_part(a, '.', 1) AS ma, split_part(b, '.', 1) AS mb,
    split_part(a, '.', 2) AS na, split_part(b, '.', 2) AS nb
  FROM v
), r AS (
  SELECT pr_id, repo, number, a AS from_version, b AS to_version,
    CASE WHEN a IS NULL OR b IS NULL THEN 'no_match'
         WHEN NOT va OR NOT vb THEN 'invalid_version'
         WHEN ma <> mb THEN 'major_change'
         WHEN ma = '0' AND na <> nb THEN 'minor_change'
         ELSE 'compatible' END AS reason
  FROM p
)
SELECT pr_id, repo, number, from_version, to_version, reason = 'compatible' AS compatible, reason FROM r
