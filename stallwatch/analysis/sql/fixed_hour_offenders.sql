WITH named AS (
    SELECT server_id, rtrim(object_name, ' ') AS object_name, strftime(event_time, '%H') AS hour, event_time
    FROM timeout_history WHERE object_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT server_id, object_name, hour, count(DISTINCT event_time::DATE) AS days, count(*) AS timeouts_in_hour,
       (sum(count(*)) OVER (PARTITION BY server_id, object_name))::BIGINT AS timeouts
FROM named GROUP BY server_id, object_name, hour
QUALIFY 2 * timeouts_in_hour > timeouts AND days >= 3
