WITH @include(feed_requests),
named AS (
    SELECT date_trunc('hour', event_time_utc) AS hour_start_utc, duration,
           rtrim(CASE event_name WHEN 'rpc_completed' THEN object_name ELSE left(sql_text, 127) END, ' ') AS name
    FROM feed WHERE result_code = 2 AND event_time_utc IS NOT NULL
)
SELECT hour_start_utc, row_number() OVER (PARTITION BY hour_start_utc ORDER BY count(*) DESC, name) AS pos,
       name AS object_name, count(*) AS timeout_count, sum(duration)::BIGINT AS sum_duration
FROM named WHERE name IS NOT NULL GROUP BY hour_start_utc, name QUALIFY pos <= 10
