WITH runs AS (
    SELECT type, ts, count(*) AS n FROM module_usage_history GROUP BY type, ts
), per_day AS (
    SELECT type, CAST(ts AS DATE) AS day, count(*) AS runs, arg_max(n, ts) AS kept, sum(n) AS n
    FROM runs GROUP BY ALL
), bounds AS (
    SELECT CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day FROM runs
), calendar AS (
    SELECT type, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT type FROM runs), bounds
)
SELECT day, type, coalesce(runs, 0) AS runs, coalesce(kept, 0) AS rows_kept,
       CAST(coalesce(n - kept, 0) AS BIGINT) AS rows_removed,
       CASE WHEN runs IS NULL THEN 'missing' WHEN runs > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM calendar LEFT JOIN per_day USING (type, day)
