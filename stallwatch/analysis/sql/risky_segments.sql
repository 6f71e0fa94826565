-- The bits of fixed say which of the five columns a segment fixes.
WITH @include(feed_requests),
segments AS (
    SELECT fixed, if(fixed & 1 > 0, server_id, NULL) AS s, if(fixed & 2 > 0, rtrim(database_name, ' '), NULL) AS d,
           if(fixed & 4 > 0, rtrim(username, ' '), NULL) AS u, if(fixed & 8 > 0, rtrim(client_hostname, ' '), NULL) AS h,
           if(fixed & 16 > 0, nullif(query_hash, 0), NULL) AS q,
           count(*) AS requests, count(*) FILTER (result_code = 2) AS timeouts
    FROM feed, range(32) masks(fixed) GROUP BY ALL
),
frequent AS (FROM segments WHERE timeouts >= 10 AND list_count([s::TEXT, d, u, h, q::TEXT]) = bit_count(fixed))
SELECT c.s AS server_id, c.d AS database_name, c.u AS username, c.h AS client_hostname, c.q AS query_hash,
       c.requests, c.timeouts, c.timeouts / c.requests AS timeout_rate, max(p.timeouts / p.requests) AS parent_rate
FROM (SELECT *, unnest([1, 2, 4, 8, 16]) AS freed FROM frequent) c
JOIN frequent p ON c.fixed & freed > 0 AND p.fixed = c.fixed - freed
    AND p.s IS NOT DISTINCT FROM if(freed = 1, NULL, c.s) AND p.d IS NOT DISTINCT FROM if(freed = 2, NULL, c.d)
    AND p.u IS NOT DISTINCT FROM if(freed = 4, NULL, c.u) AND p.h IS NOT DISTINCT FROM if(freed = 8, NULL, c.h)
    AND p.q IS NOT DISTINCT FROM if(freed = 16, NULL, c.q)
GROUP BY ALL HAVING bool_and(2 * c.timeouts * p.requests >= 3 * p.timeouts * c.requests)
