WITH @include(judged_events)
SELECT server_id, event_time::DATE AS event_date, rtrim(object_name, ' ') AS object_name, count(*) AS timeouts,
       count(record_id) AS merged_timeouts, count(duration) AS duration_count, sum(duration)::BIGINT AS sum_duration,
       sum(cpu_time)::BIGINT AS sum_cpu, max(event_time) AS last_event_time
FROM (FROM timeout_history UNION ALL BY NAME FROM new_events)
WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
