WITH @include(feed_requests),
queries AS (
    SELECT rtrim(database_name, ' ') AS database_name, query_hash, count(*) AS requests,
           count(*) FILTER (result_code = 2) AS timeouts, count(*) FILTER (result_code = 1) AS errors,
           list(duration ORDER BY duration) FILTER (result_code = 0 AND duration IS NOT NULL) AS ok
    FROM feed WHERE query_hash <> 0 GROUP BY 1, 2
)
SELECT * EXCLUDE (ok), timeouts / requests AS timeout_rate, ok[(95 * len(ok) + 99) // 100] AS p95_ok_duration,
       ok[-1] AS max_ok_duration
FROM queries
