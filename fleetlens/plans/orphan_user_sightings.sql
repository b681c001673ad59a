-- Per module id: sightings by user ids matching no installation, and their share of the id's rows.
WITH t AS (
  SELECT s.module_id, s.user_id,
         NOT EXISTS (SELECT 1 FROM installs i WHERE i.install_id = s.user_id) AS orphan
  FROM module_last_seen s
)
SELECT module_id, count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE orphan) AS orphan_users,
       (count(*) FILTER (WHERE orphan)) / count(*) AS share
FROM t GROUP BY module_id HAVING count(*) FILTER (WHERE orphan) > 0
