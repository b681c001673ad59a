-- The typed file table: one row per (repo_id, path) with decoded text and its status.
WITH f AS (
  SELECT DISTINCT repo_id, repo, path, sha, size, encoding,
    CASE WHEN encoding <> 'none'
         THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS text
  FROM repo_files
)
SELECT repo_id, repo, path, sha, size, text AS content,
       CASE WHEN text IS NOT NULL THEN 'ok' WHEN encoding = 'none' THEN 'missing_body'
            ELSE 'undecodable' END AS status
FROM f
