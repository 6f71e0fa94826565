WITH report_rows AS (SELECT 'fleet' AS report, * FROM timeout_history WHERE event_time IS NOT NULL),
@include(top_groups)
SELECT * EXCLUDE (report) FROM top_groups
