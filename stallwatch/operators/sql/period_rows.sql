-- History with its scheduled periods, and the names of each server and period ranked by count.
period_rows AS (
    SELECT * REPLACE (rtrim(object_name, ' ') AS object_name), event_time AS local_time,
           @include(period_bounds)
    FROM timeout_history WHERE event_time IS NOT NULL
),
period_ranks AS (
    SELECT server_id, period_start, period_end, object_name, count(*) AS timeout_count,
           row_number() OVER (PARTITION BY server_id, period_end ORDER BY count(*) DESC, object_name) AS pos
    FROM period_rows WHERE object_name IS NOT NULL
    GROUP BY server_id, period_start, period_end, object_name
)
