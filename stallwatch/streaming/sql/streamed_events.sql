-- What the streaming ingest stores, apart from the ids.
WITH @include(judged_events)
SELECT DISTINCT record_id, server_id, event_time, event_time_utc, cpu_time, duration, physical_reads, logical_reads, writes,
       row_count, result, username, transaction_id, sql_text, session_id, database_name, client_hostname, query_type, object_name
FROM judged_events WHERE event_time_utc IS NOT NULL AND NOT is_suppressed
