WITH @include(feed_requests)
SELECT server_id, session_id, transaction_id, event_id AS timeout_event_id, event_time_utc AS timeout_utc,
       count(*) OVER so_far - 1 AS requests_before, count(*) OVER whole - count(*) OVER so_far AS requests_after,
       (sum(coalesce(writes, 0)) OVER so_far)::BIGINT AS sum_writes, (sum(coalesce(cpu_time, 0)) OVER so_far)::BIGINT AS sum_cpu,
       ended - min(coalesce(started, ended)) OVER so_far AS open_time
FROM feed WHERE ended IS NOT NULL AND session_id IS NOT NULL AND transaction_id <> 0
WINDOW whole AS (PARTITION BY server_id, session_id, transaction_id),
       so_far AS (PARTITION BY server_id, session_id, transaction_id ORDER BY ended, event_id)
QUALIFY result_code = 2 AND count(*) FILTER (result_code = 2) OVER so_far = 1
