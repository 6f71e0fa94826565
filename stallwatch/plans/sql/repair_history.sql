WITH @include(judged_events),
lost AS (
    SELECT min(record_id) AS record_id, server_id, event_time, event_time_utc, cpu_time, duration, physical_reads, logical_reads,
           writes, row_count, result, username, transaction_id, sql_text, session_id, database_name, client_hostname,
           query_type, object_name
    FROM judged_events e
    WHERE event_time_utc <= mark AND NOT is_suppressed AND NOT EXISTS (
        FROM timeout_history h
        WHERE h.server_id = e.server_id AND h.event_time_utc = e.event_time_utc
          AND h.duration IS NOT DISTINCT FROM e.duration AND h.sql_text IS NOT DISTINCT FROM e.sql_text)
    GROUP BY ALL
),
combined AS (
    FROM timeout_history WHERE id NOT IN (SELECT id FROM (@include(duplicate_history_rows)))
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(id), 0) FROM timeout_history) + row_number() OVER (ORDER BY record_id) AS id, * FROM lost
),
zoned AS (
    SELECT combined.*, coalesce(timezone(time_zone, timezone('UTC', event_time_utc)), event_time) AS mended
    FROM combined LEFT JOIN (FROM monitored_servers WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (server_id)
)
SELECT * EXCLUDE (mended) REPLACE (mended AS event_time),
       CASE WHEN record_id IS NOT NULL THEN 'restored' WHEN mended IS DISTINCT FROM event_time THEN 'retimed' ELSE 'kept' END AS change
FROM zoned
