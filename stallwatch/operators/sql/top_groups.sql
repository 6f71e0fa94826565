-- The groups of each report in report_rows, and the ten most frequent of them.
group_stats AS (
    SELECT report, rtrim(object_name, ' ') AS object_name, rtrim(query_type, ' ') AS query_type, rtrim(result, ' ') AS result,
           sum(cpu_time)::BIGINT AS sum_cpu, (sum(duration) // count(duration))::BIGINT AS avg_duration,
           sum(physical_reads)::BIGINT AS sum_physical_reads, sum(logical_reads)::BIGINT AS sum_logical_reads,
           sum(writes)::BIGINT AS sum_writes, (sum(row_count) // count(row_count))::BIGINT AS avg_row_count,
           count(object_name) AS timeout_count
    FROM report_rows GROUP BY 1, 2, 3, 4
),
top_groups AS (
    SELECT row_number() OVER (PARTITION BY report ORDER BY timeout_count DESC, object_name NULLS FIRST,
                              query_type NULLS FIRST, result NULLS FIRST) AS pos, *
    FROM group_stats QUALIFY pos <= 10
)
