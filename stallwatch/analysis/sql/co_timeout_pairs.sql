WITH sightings AS (
    SELECT DISTINCT rtrim(object_name, ' ') AS name, server_id, time_bucket(INTERVAL 5 MINUTE, event_time_utc) AS slot
    FROM timeout_history WHERE object_name IS NOT NULL AND event_time_utc IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS slots FROM sightings)
SELECT a.name AS object_a, b.name AS object_b, count(*) AS slots_together, a.slots AS slots_a, b.slots AS slots_b,
       count(*) * (SELECT count(DISTINCT (server_id, slot)) FROM sightings) / (a.slots * b.slots) AS lift
FROM counted a JOIN counted b ON a.server_id = b.server_id AND a.slot = b.slot AND a.name < b.name
GROUP BY a.name, b.name, a.slots, b.slots HAVING count(*) >= 5
