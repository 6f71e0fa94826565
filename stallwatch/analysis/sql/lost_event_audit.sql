WITH @include(judged_events)
SELECT DISTINCT record_id, server_id, written_at, event_time_utc, object_name, mark
FROM judged_events e
WHERE event_time_utc <= mark AND NOT is_suppressed AND NOT EXISTS (
    FROM timeout_history h
    WHERE h.server_id = e.server_id AND h.event_time_utc = e.event_time_utc
      AND h.duration IS NOT DISTINCT FROM e.duration AND h.sql_text IS NOT DISTINCT FROM e.sql_text)
