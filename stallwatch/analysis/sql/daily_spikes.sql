WITH days AS (
    SELECT server_id, event_time::DATE AS event_date, count(*) AS timeouts
    FROM timeout_history WHERE event_time IS NOT NULL GROUP BY 1, 2
),
judged AS (SELECT * FROM days QUALIFY event_date >= min(event_date) OVER (PARTITION BY server_id) + 14),
earlier AS (
    SELECT j.*, coalesce(d.timeouts, 0) AS n, median(n) OVER (PARTITION BY j.server_id, j.event_date) AS baseline
    FROM (SELECT *, unnest(range(1, 15))::INT AS back FROM judged) j
    LEFT JOIN days d ON d.server_id = j.server_id AND d.event_date = j.event_date - j.back
)
SELECT server_id, event_date, timeouts, baseline, median(abs(n - baseline)) AS spread,
       (timeouts - baseline) / greatest(spread, 1) AS score, score > 5 AS is_spike
FROM earlier GROUP BY server_id, event_date, timeouts, baseline
