WITH @include(period_rows),
entries AS (
    SELECT *, period_start IS DISTINCT FROM lag(period_end) OVER (PARTITION BY server_id, object_name ORDER BY period_end) AS enters
    FROM period_ranks WHERE pos <= 10
),
streaks AS (SELECT *, sum(enters::INT) OVER (PARTITION BY server_id, object_name ORDER BY period_end) AS streak FROM entries)
SELECT server_id, object_name, min(period_end) AS first_period_end, max(period_end) AS last_period_end,
       count(*) AS periods, sum(timeout_count)::BIGINT AS timeouts, min(pos) AS best_pos
FROM streaks GROUP BY server_id, object_name, streak HAVING count(*) >= 3
