WITH @include(judged_events),
drafted AS (SELECT *, EXISTS (FROM compiled_rules WHERE kind = 'draft' AND @include(rule_match)) AS is_hidden FROM new_events),
report_rows AS (
    SELECT server_id AS report, * FROM (FROM timeout_history UNION ALL BY NAME FROM drafted WHERE NOT is_hidden)
    WHERE event_time IS NOT NULL
),
@include(top_groups),
totals AS (SELECT server_id, count(*) AS total FROM report_rows GROUP BY server_id)
SELECT server_id, top.* EXCLUDE (report),
       (SELECT count(record_id) FROM report_rows own
        WHERE own.report = top.report AND rtrim(own.object_name, ' ') IS NOT DISTINCT FROM top.object_name
          AND rtrim(own.query_type, ' ') IS NOT DISTINCT FROM top.query_type
          AND rtrim(own.result, ' ') IS NOT DISTINCT FROM top.result) AS new_rows,
       (SELECT count(*) FROM drafted WHERE is_hidden AND drafted.server_id = top.report) AS hidden_by_drafts,
       total, total > coalesce(threshold, 0) AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
FROM totals LEFT JOIN monitored_servers USING (server_id) JOIN top_groups top ON report = server_id
