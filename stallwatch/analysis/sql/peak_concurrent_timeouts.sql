WITH edges AS (
    SELECT server_id, unnest([event_time_utc - to_microseconds(duration), event_time_utc]) AS moment, unnest([1, -1]) AS change
    FROM timeout_history WHERE event_time_utc IS NOT NULL AND duration > 0
),
levels AS (
    SELECT *, sum(change) OVER in_order AS level, epoch_us(lead(moment) OVER in_order) - epoch_us(moment) AS lasts
    FROM edges WINDOW in_order AS (PARTITION BY server_id ORDER BY moment)
)
SELECT server_id, count(*) // 2 AS timeouts, max(level)::BIGINT AS peak, first(moment ORDER BY level DESC, moment) AS peak_at_utc,
       (sum(lasts) FILTER (level > 0))::BIGINT AS affected_time
FROM levels GROUP BY server_id
