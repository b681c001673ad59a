WITH members AS (
    SELECT install_id, created_at, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week
    FROM installs
    WHERE app_name = 'cuebox' AND created_at >= TIMESTAMP '2025-09-08'
      AND install_id IN (SELECT install_id FROM install_reports WHERE reported_at < TIMESTAMP '2026-03-01')
), weeks AS (
    SELECT cohort_week, count(*) AS installs FROM members GROUP BY cohort_week
), periods AS (
    SELECT cohort_week, installs, CAST(unnest(range(0, 10)) AS INTEGER) AS period FROM weeks
), seen AS (
    SELECT DISTINCT install_id, cohort_week,
           CAST(date_diff('microsecond', created_at, reported_at) // (28 * 86400000000) AS INTEGER) AS period
    FROM members JOIN install_reports USING (install_id)
    WHERE reported_at >= created_at
)
SELECT cohort_week, period, installs, count(install_id) AS retained, count(install_id) / installs AS retention
FROM periods LEFT JOIN seen USING (cohort_week, period)
WHERE cohort_week + 7 + 28 * (period + 1) <= DATE '2026-03-01'
GROUP BY cohort_week, period, installs
