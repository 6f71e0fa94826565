WITH @include(judged_events),
report_rows AS (
    SELECT rtrim(database_name, ' ') AS report, * FROM judged_events
    WHERE query_type IS NOT NULL AND result_code = 2 AND event_time_utc IS NOT NULL AND NOT is_suppressed
),
@include(top_groups)
SELECT report AS database_name, * EXCLUDE (report) FROM top_groups
