-- Candidates bumping the same package in one repository: the latest and the ones it supersedes.
WITH c AS (
  SELECT DISTINCT pr_id, title, updated_at, regexp_extract(repository_url, '[^/]*$', 0) AS repo
  FROM pull_requests
  WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'cuebox-hq'
    AND lower(user_login) = 'dependabot[bot]'
), b AS (
  SELECT pr_id, updated_at, repo,
         regexp_replace(regexp_extract(lower(title), 'bump (.+) (\d.+) to (\d.+)', 1), ' from$', '') AS package
  FROM c WHERE regexp_matches(lower(title), 'bump (.+) (\d.+) to (\d.+)')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY repo, package ORDER BY updated_at DESC, pr_id DESC) AS rn,
         count(*) OVER (PARTITION BY repo, package) AS n
  FROM b
)
SELECT repo, package, n AS pr_count,
       max(CASE WHEN rn = 1 THEN pr_id END) AS latest_pr_id,
       list_sort(list(pr_id) FILTER (WHERE rn > 1)) AS superseded_pr_ids
FROM r WHERE n >= 2 GROUP BY repo, package, n
