-- Report requests with their defaults, the history rows of each, and its decision.
requests AS (
    SELECT request_id, server_id, recipients, coalesce(threshold, 0)::BIGINT AS threshold,
           coalesce(nullif(start_time, TIMESTAMP '1900-01-01'), called_at - INTERVAL 24 HOUR) AS window_start,
           coalesce(nullif(end_time, TIMESTAMP '1901-01-01'), called_at) AS window_end
    FROM report_requests
),
report_rows AS (
    SELECT request_id AS report, timeout_history.* FROM requests JOIN timeout_history USING (server_id)
    WHERE event_time > window_start AND event_time <= window_end
),
decisions AS (
    SELECT request_id, window_start, window_end, count(report) AS total, threshold,
           total > 0 AND total > threshold AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
    FROM requests LEFT JOIN report_rows ON report = request_id
    GROUP BY request_id, window_start, window_end, threshold, recipients
)
