WITH @include(judged_events),
report_rows AS (SELECT server_id AS report, * FROM new_events WHERE event_time_utc <= TIMESTAMP '2024-04-02 16:00'),
@include(top_groups),
totals AS (SELECT server_id, mark, count(*) AS total FROM report_rows GROUP BY ALL)
SELECT server_id, top_groups.* EXCLUDE (report), mark AS window_start, total,
       total > coalesce(threshold, 0) AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
FROM totals LEFT JOIN monitored_servers USING (server_id) JOIN top_groups ON report = server_id
