WITH RECURSIVE @include(feed_requests),
timeouts AS (SELECT event_id, server_id, event_time_utc FROM feed WHERE result_code = 2 AND event_time_utc IS NOT NULL),
notices AS (
    SELECT server_id, min(event_time_utc) AS notice_utc FROM timeouts GROUP BY server_id
    UNION ALL
    SELECT server_id, min(event_time_utc) FROM notices JOIN timeouts USING (server_id)
    WHERE event_time_utc >= notice_utc + INTERVAL 30 MINUTE GROUP BY server_id
)
SELECT first(event_id ORDER BY event_time_utc, event_id) AS event_id, server_id, notice_utc, count(*) - 1 AS muted
FROM notices JOIN timeouts USING (server_id)
WHERE event_time_utc >= notice_utc AND event_time_utc < notice_utc + INTERVAL 30 MINUTE
GROUP BY server_id, notice_utc
