WITH @include(period_rows),
report_rows AS (SELECT struct_pack(server_id, period_start, period_end) AS report, * FROM period_rows),
@include(top_groups)
SELECT report.server_id, report.period_end, pos, report.period_start, * EXCLUDE (report, pos) FROM top_groups
