WITH records AS (
    SELECT server_id, coalesce(strlen(event_data), 0) AS bytes,
           written_at + to_minutes(coalesce(utc_offset_minutes, 0)) AS local_time,
           @include(period_bounds)
    FROM (SELECT DISTINCT * FROM trace_events) LEFT JOIN monitored_servers USING (server_id)
    WHERE starts_with(file_name, 'timeouts_queries')
)
SELECT server_id, count(*) OVER (PARTITION BY server_id) AS runs, period_end AS peak_run_at, count(*) AS peak_records,
       sum(bytes)::BIGINT AS peak_bytes, peak_bytes / (200 * 1024 * 1024) AS capacity_share
FROM records GROUP BY server_id, period_end
QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY peak_bytes DESC, period_end DESC) = 1
