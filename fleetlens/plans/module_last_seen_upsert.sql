-- One latest last_seen per (module_id, user_id) of the module sighting export.
SELECT module_id, user_id, max(last_seen) AS last_seen FROM module_last_seen GROUP BY module_id, user_id
