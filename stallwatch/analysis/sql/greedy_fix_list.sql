WITH RECURSIVE @include(period_rows),
cells AS (
    SELECT server_id, period_end, object_name, greatest(coalesce(threshold, 0), 0) AS tolerated, count(*) AS n
    FROM period_rows LEFT JOIN monitored_servers USING (server_id) GROUP BY ALL
),
fixes AS (
    SELECT 0::BIGINT AS step, []::VARCHAR[] AS fixed, 0::BIGINT AS alerts_silenced, 0::BIGINT AS timeouts_removed,
           0::BIGINT AS alerts_left
    UNION ALL (
        WITH remaining AS (
            SELECT step, fixed, cells.*, sum(n) OVER (PARTITION BY server_id, period_end) AS total
            FROM fixes JOIN cells ON object_name IS NULL OR NOT list_contains(fixed, object_name) WHERE step < 10
        ),
        alerting AS (SELECT *, count(DISTINCT (server_id, period_end)) OVER () AS alerts FROM remaining WHERE total > tolerated)
        SELECT step + 1, list_append(fixed, object_name), count(*) FILTER (total - n <= tolerated) AS silenced,
               sum(n)::BIGINT AS removed, alerts - silenced
        FROM alerting WHERE object_name IS NOT NULL GROUP BY step, fixed, alerts, object_name
        ORDER BY silenced DESC, removed DESC, object_name LIMIT 1
    )
)
SELECT step, fixed[-1] AS object_name, alerts_silenced, timeouts_removed, alerts_left FROM fixes WHERE step > 0
