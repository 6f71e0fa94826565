WITH names AS (
    SELECT rtrim(object_name, ' ') AS object_name, count(*) AS timeouts, coalesce(sum(duration), 0)::BIGINT AS lost_time
    FROM timeout_history WHERE object_name IS NOT NULL GROUP BY 1
)
SELECT *, row_number() OVER by_time AS time_pos, row_number() OVER (ORDER BY timeouts DESC, object_name) AS count_pos,
       sum(lost_time) OVER by_time / nullif(sum(lost_time) OVER (), 0) AS cumulative_share
FROM names WINDOW by_time AS (ORDER BY lost_time DESC, object_name)
