-- Per telemetry table: rows, null times, rows at or after 2026-03-02 00:00, latest time.
SELECT 'installs' AS table_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS null_times,
       count(*) FILTER (WHERE updated_at >= TIMESTAMP '2026-03-02 00:00:00') AS future_rows, max(updated_at) AS max_time
FROM installs
UNION ALL
SELECT 'module_last_seen', count(*), count(*) FILTER (WHERE last_seen IS NULL),
       count(*) FILTER (WHERE last_seen >= TIMESTAMP '2026-03-02 00:00:00'), max(last_seen)
FROM module_last_seen
UNION ALL
SELECT 'surface_last_seen', count(*), count(*) FILTER (WHERE last_seen IS NULL),
       count(*) FILTER (WHERE last_seen >= TIMESTAMP '2026-03-02 00:00:00'), max(last_seen)
FROM surface_last_seen
