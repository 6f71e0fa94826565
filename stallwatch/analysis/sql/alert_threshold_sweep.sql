WITH @include(period_rows),
totals AS (SELECT server_id, period_end, count(*) AS total FROM period_rows GROUP BY ALL)
SELECT server_id, threshold, count(*) AS periods, count(*) FILTER (total > threshold) AS alerts,
       coalesce(sum(total) FILTER (total > threshold), 0)::BIGINT AS alerted_timeouts,
       alerted_timeouts / sum(total) AS alerted_share
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 25, 50, 100, 1000])::BIGINT AS threshold FROM totals)
GROUP BY server_id, threshold
