-- One latest last_seen per (id, surface_description) of the surface sighting export.
SELECT id, surface_description, max(last_seen) AS last_seen FROM surface_last_seen GROUP BY id, surface_description
