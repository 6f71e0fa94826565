WITH @include(feed_requests),
timed AS (FROM feed WHERE ended IS NOT NULL AND duration > 0),
loads AS (
    SELECT server_id, result_code,
           (SELECT count(*) - 1 FROM timed other
            WHERE other.server_id = own.server_id AND other.started <= own.started AND other.ended > own.started) AS others
    FROM timed own
),
bands AS (
    SELECT server_id, if(others = 0, 0, 2 ** floor(log2(greatest(others, 1))))::BIGINT AS load_band,
           count(*) AS requests, count(*) FILTER (result_code = 2) AS timeouts
    FROM loads GROUP BY ALL
)
SELECT *, timeouts / requests AS timeout_rate, sum(timeouts) OVER below / sum(requests) OVER below AS lower_rate,
       coalesce(timeouts >= 5 AND timeouts * sum(requests) OVER below >= 2 * requests * sum(timeouts) OVER below, false) AS overloaded
FROM bands WINDOW below AS (PARTITION BY server_id ORDER BY load_band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
