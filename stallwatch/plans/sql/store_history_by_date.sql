SELECT event_time::DATE AS event_date, count(*) AS stored_rows, count(DISTINCT server_id) AS servers,
       min(id) AS min_id, max(id) AS max_id, max(event_time_utc) AS last_event_utc,
       sum(duration)::BIGINT AS sum_duration, sum(length(sql_text))::BIGINT AS sql_chars
FROM timeout_history GROUP BY 1
