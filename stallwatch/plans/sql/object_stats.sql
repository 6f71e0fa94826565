WITH report_rows AS (SELECT server_id AS report, * FROM timeout_history WHERE event_time IS NOT NULL),
@include(top_groups)
SELECT report AS server_id, * EXCLUDE (report) FROM group_stats
