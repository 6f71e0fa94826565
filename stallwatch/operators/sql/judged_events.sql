-- Captured events with their local time, their server's mark, and whether a rule matches them.
@include(decoded_records),
@include(rule_regexes),
marks AS (SELECT server_id, max(event_time_utc) AS stored_until FROM timeout_history GROUP BY server_id),
judged_events AS (
    SELECT captured_events.*, to_minutes(coalesce(utc_offset_minutes, 0)) AS utc_offset,
           event_time_utc + utc_offset AS event_time,
           coalesce(stored_until, TIMESTAMP '2001-01-01') AS mark,
           EXISTS (FROM rules WHERE @include(rule_match)) AS is_suppressed
    FROM captured_events LEFT JOIN monitored_servers USING (server_id) LEFT JOIN marks USING (server_id)
),
new_events AS (SELECT * FROM judged_events WHERE event_time_utc > mark AND NOT is_suppressed)
