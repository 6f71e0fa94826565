WITH @include(feed_requests)
SELECT server_id, time_bucket(INTERVAL 5 MINUTE, event_time_utc) - to_minutes(back) AS window_start_utc,
       count(*) AS requests, count(*) FILTER (result_code = 2) AS timeouts, timeouts / requests AS timeout_rate
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM feed WHERE event_time_utc IS NOT NULL)
GROUP BY 1, 2 HAVING timeouts >= 3 AND 4 * timeouts >= requests
