WITH report_rows AS (SELECT server_id AS report, * FROM timeout_history WHERE event_time IS NOT NULL),
@include(top_groups),
totals AS (SELECT server_id, count(*) AS total FROM report_rows GROUP BY server_id)
SELECT server_id, top_groups.* EXCLUDE (report), total,
       total > coalesce(threshold, 0) AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
FROM totals LEFT JOIN monitored_servers USING (server_id) JOIN top_groups ON report = server_id
