WITH @include(feed_requests),
steps AS (
    SELECT rtrim(database_name, ' ') AS database_name, rtrim(username, ' ') AS username,
           (duration::HUGEINT + 999999) // 1000000 AS second, count(*) AS ended, count_if(result_code <> 2) AS done
    FROM feed WHERE result_code IS NOT NULL AND duration >= 0 GROUP BY 1, 2, 3
),
curves AS (
    SELECT *, sum(ended) OVER (PARTITION BY database_name, username ORDER BY second DESC) AS running FROM steps
)
SELECT database_name, username, limit_seconds, sum(ended)::BIGINT AS requests,
       coalesce(sum(done) FILTER (second <= limit_seconds), 0)::BIGINT AS finished,
       coalesce(sum(ended) FILTER (second > limit_seconds), 0)::BIGINT AS seen_running,
       1 - coalesce(product(1 - done / running) FILTER (second <= limit_seconds), 1) AS finishing_share
FROM (SELECT *, unnest([5, 15, 30, 60, 120, 300])::BIGINT AS limit_seconds FROM curves)
GROUP BY database_name, username, limit_seconds
