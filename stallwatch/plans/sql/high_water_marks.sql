WITH @include(judged_events),
known AS (
    SELECT server_id FROM timeout_history UNION SELECT server_id FROM trace_events UNION SELECT server_id FROM monitored_servers
),
kept AS (SELECT server_id, count(*) AS n, max(id) AS last_id FROM timeout_history GROUP BY 1),
waiting AS (
    SELECT server_id, count(*) AS n, min(event_time_utc) AS oldest FROM judged_events WHERE event_time_utc > mark GROUP BY 1
)
SELECT server_id, server_id IN (SELECT server_id FROM monitored_servers) AS listed, coalesce(kept.n, 0) AS stored_rows,
       last_id, coalesce(stored_until, TIMESTAMP '2001-01-01') AS mark, coalesce(waiting.n, 0) AS pending,
       oldest AS oldest_pending_utc
FROM known LEFT JOIN kept USING (server_id) LEFT JOIN marks USING (server_id) LEFT JOIN waiting USING (server_id)
