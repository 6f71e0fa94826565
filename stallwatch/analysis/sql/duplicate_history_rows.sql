WITH copy_sets AS (
    SELECT * EXCLUDE (id, event_time), list(id ORDER BY id) AS ids
    FROM timeout_history WHERE event_time_utc IS NOT NULL GROUP BY ALL
)
SELECT unnest(ids[2:]) AS id, server_id, event_time_utc, ids[1] AS original_id, len(ids) AS copies FROM copy_sets
