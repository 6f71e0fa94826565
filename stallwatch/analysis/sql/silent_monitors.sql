WITH @include(period_rows),
calendar AS (SELECT period_end, count(*) AS fleet_rows FROM period_rows GROUP BY ALL),
grid AS (
    SELECT *, count(own_rows) OVER (PARTITION BY server_id ORDER BY period_end) AS heard,
           count(own_rows) OVER (PARTITION BY server_id ORDER BY period_end DESC) AS to_hear
    FROM (SELECT DISTINCT server_id FROM period_rows) CROSS JOIN calendar
    LEFT JOIN (SELECT server_id, period_end, count(*) AS own_rows FROM period_rows GROUP BY ALL) USING (server_id, period_end)
),
shares AS (SELECT server_id, sum(own_rows) AS own, sum(fleet_rows) AS fleet FROM grid WHERE heard > 0 AND to_hear > 0 GROUP BY ALL)
SELECT server_id, min(period_end) AS first_period_end, max(period_end) AS last_period_end, count(*) AS periods,
       own * sum(fleet_rows) / fleet AS expected, if(to_hear = 0, 'ongoing', 'resumed') AS status
FROM grid JOIN shares USING (server_id) WHERE own_rows IS NULL AND heard > 0
GROUP BY server_id, heard, to_hear, own, fleet HAVING own * sum(fleet_rows) >= 10 * fleet
UNION ALL
SELECT server_id, min(period_end), max(period_end), count(*), NULL, 'never'
FROM monitored_servers CROSS JOIN calendar WHERE server_id NOT IN (SELECT server_id FROM period_rows) GROUP BY server_id
