-- In-scope candidates: exact bot login, module or surface repository, no protected base package.
WITH c AS (
  SELECT DISTINCT pr_id, number, title, html_url, user_login,
         regexp_extract(repository_url, '[^/]*$', 0) AS repo
  FROM pull_requests
  WHERE is_pr AND state = 'open' AND NOT repo_archived AND owner = 'cuebox-hq'
    AND lower(user_login) = 'dependabot[bot]'
)
SELECT pr_id, repo, number, title, html_url FROM c
WHERE user_login = 'dependabot[bot]'
  AND (starts_with(repo, 'cuebox-module-') OR starts_with(repo, 'cuebox-surface-'))
  AND NOT contains(lower(title), '@cuebox-module/base')
  AND NOT contains(lower(title), '@cuebox-surface/base')
