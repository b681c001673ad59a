-- Decodable bodies whose git blob SHA-1 or byte length disagrees with the recorded sha and size.
WITH f AS (
  SELECT DISTINCT repo_id, repo, path, sha, size,
    CASE WHEN encoding <> 'none' THEN try(from_base64(regexp_replace(content, '\s', '', 'g'))) END AS raw
  FROM repo_files
), h AS (
  SELECT repo_id, repo, path, sha, size,
         sha1(CAST('blob ' || CAST(octet_length(raw) AS VARCHAR) AS BLOB) || '\x00'::BLOB || raw) AS computed_sha,
         octet_length(raw) = size AS size_matches
  FROM f WHERE raw IS NOT NULL
)
SELECT repo_id, repo, path, sha, computed_sha, size, size_matches FROM h
WHERE computed_sha <> sha OR NOT size_matches
