WITH @include(period_rows),
due AS (
    SELECT server_id, threshold, recipients, boundary AS local_time, @include(period_bounds)
    FROM (SELECT server_id FROM timeout_history UNION SELECT server_id FROM monitored_servers)
    LEFT JOIN monitored_servers USING (server_id),
    generate_series(TIMESTAMP '2024-03-20', TIMESTAMP '2024-03-28', INTERVAL 2 HOUR) boundaries(boundary)
    WHERE isodow(boundary) <= 5 AND hour(boundary) IN (6, 16)
      AND boundary - to_minutes(coalesce(utc_offset_minutes, 0)) > TIMESTAMP '2024-03-22 14:00'
      AND boundary - to_minutes(coalesce(utc_offset_minutes, 0)) <= TIMESTAMP '2024-03-25 14:00'
),
report_rows AS (SELECT struct_pack(server_id, period_end) AS report, * FROM period_rows),
@include(top_groups)
SELECT server_id, period_end, period_start, coalesce(events, 0) AS total, object_name AS top_object, timeout_count AS top_count,
       total > 0 AND total > coalesce(threshold, 0) AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
FROM due
LEFT JOIN (SELECT server_id, period_end, count(*) AS events FROM period_rows GROUP BY ALL) USING (server_id, period_end)
LEFT JOIN (SELECT report.*, object_name, timeout_count FROM top_groups WHERE pos = 1) USING (server_id, period_end)
