WITH named AS (
    SELECT id, server_id, event_time_utc, rtrim(object_name, ' ') AS name,
           min(event_time_utc) OVER (PARTITION BY name) AS first_seen_utc, max(event_time_utc) OVER () AS latest
    FROM timeout_history WHERE object_name IS NOT NULL AND event_time_utc IS NOT NULL
)
SELECT name AS object_name, first_seen_utc, max(event_time_utc) AS last_seen_utc,
       first(server_id ORDER BY event_time_utc, id) AS first_server_id, count(*) AS timeouts,
       count(DISTINCT server_id) AS servers,
       count(DISTINCT server_id) FILTER (event_time_utc <= first_seen_utc + INTERVAL 24 HOUR) AS servers_first_day
FROM named WHERE first_seen_utc > latest - INTERVAL 14 DAY GROUP BY name, first_seen_utc HAVING count(*) >= 3
