WITH @include(feed_requests),
plans AS (
    SELECT query_hash, plan_handle, min(event_time_utc) AS first_seen_utc, count(*) AS requests,
           count(*) FILTER (result_code = 2) AS timeouts,
           row_number() OVER (PARTITION BY query_hash ORDER BY min(event_time_utc), plan_handle) AS place
    FROM feed WHERE query_hash <> 0 AND plan_handle IS NOT NULL AND event_time_utc IS NOT NULL GROUP BY 1, 2
)
SELECT c.query_hash, c.plan_handle, p.plan_handle AS previous_plan_handle, c.first_seen_utc, c.requests, c.timeouts,
       p.requests AS previous_requests, p.timeouts AS previous_timeouts,
       c.requests >= 10 AND p.requests >= 10 AND c.timeouts >= 3
           AND c.timeouts * p.requests >= 2 * p.timeouts * c.requests AS regressed
FROM plans c JOIN plans p ON p.query_hash = c.query_hash AND p.place = c.place - 1
