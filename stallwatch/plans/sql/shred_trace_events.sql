WITH @include(decoded_records)
SELECT record_id, server_id, event_time_utc, cpu_time, duration, physical_reads, logical_reads, writes, row_count, result,
       username, transaction_id, sql_text, session_id, database_name, client_hostname, query_type, object_name
FROM sound_events
