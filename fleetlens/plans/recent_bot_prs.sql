-- The latest 100 candidates, newest update first, ranked from 1.
WITH c AS (
  SELECT DISTINCT pr_id, number, title, html_url, user_login, updated_at,
         regexp_extract(repository_url, '[^/]*$', 0) AS repo
  FROM pull_requests
  WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'cuebox-hq'
    AND lower(user_login) = 'dependabot[bot]'
), r AS (
  SELECT *, row_number() OVER (ORDER BY updated_at DESC, html_url ASC, pr_id ASC) AS rank FROM c
)
SELECT CAST(rank AS INTEGER) AS rank, pr_id, repo, number, title, html_url, user_login, updated_at
FROM r WHERE rank <= 100
