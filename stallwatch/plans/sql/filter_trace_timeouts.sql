WITH @include(decoded_records)
SELECT record_id, server_id, file_name, event_name, event_time_utc, event_data
FROM sound_events WHERE query_type IS NOT NULL AND result_code = 2
