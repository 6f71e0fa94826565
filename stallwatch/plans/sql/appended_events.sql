-- What an incremental ingest appends, apart from the ids.
WITH @include(judged_events)
SELECT server_id, event_time, event_time_utc, cpu_time, duration, physical_reads, logical_reads, writes, row_count, result,
       username, transaction_id, sql_text, session_id, database_name, client_hostname, query_type, object_name
FROM new_events
