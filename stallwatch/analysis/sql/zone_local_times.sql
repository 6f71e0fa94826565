SELECT id, server_id, timezone(time_zone, timezone('UTC', event_time_utc)) AS zone_time, strftime(zone_time, '%H') AS hour,
       (epoch_us(event_time) - epoch_us(zone_time)) // 60000000 AS drift_minutes
FROM timeout_history
LEFT JOIN (FROM monitored_servers WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (server_id)
