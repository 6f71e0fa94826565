WITH report_rows AS (SELECT server_id AS report, * FROM timeout_history WHERE event_time IS NOT NULL),
@include(top_groups),
cells AS (
    SELECT *, (abs(avg_duration::HUGEINT) + 5000) // 10000 AS hundredths,
           [CASE WHEN n IS NULL THEN '0' WHEN n = 0 THEN '' ELSE replace(format('{:,}', n), ',', ' ') END
            FOR n IN [sum_cpu // 1000, sum_physical_reads, sum_logical_reads, sum_writes, avg_row_count, timeout_count]] AS shown
    FROM top_groups
)
SELECT report AS server_id, pos, coalesce(left(object_name, 255), 'n/a') AS object_name,
       coalesce(query_type, 'n/a') AS query_type, coalesce(result, 'n/a') AS result, shown[1] AS cpu_ms,
       coalesce(CASE WHEN avg_duration < 0 AND hundredths > 0 THEN '-' ELSE '' END
                || replace(format('{:,}.{:02d}', (hundredths // 100)::BIGINT, (hundredths % 100)::INT), ',', ' '), '0') AS avg_duration_s,
       shown[2] AS sum_physical_reads, shown[3] AS sum_logical_reads, shown[4] AS sum_writes,
       shown[5] AS avg_row_count, shown[6] AS timeout_count
FROM cells
