WITH @include(decoded_records)
SELECT record_id, server_id, file_name, reason, copies, event_data FROM decoded_records WHERE reason IS NOT NULL
