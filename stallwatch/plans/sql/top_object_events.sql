WITH @include(period_rows)
SELECT id, server_id, period_end, pos, object_name, strftime(event_time, '%H') AS hour, duration, username, client_hostname
FROM period_rows JOIN period_ranks USING (server_id, period_end, object_name) WHERE pos <= 10
