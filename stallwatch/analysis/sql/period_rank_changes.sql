WITH @include(period_rows)
SELECT c.server_id, c.period_end, c.pos, c.object_name, c.timeout_count, p.pos AS previous_pos,
       coalesce(p.timeout_count, 0) AS previous_count,
       CASE WHEN p.pos IS NULL OR p.pos > 10 THEN 'entered' WHEN c.pos < p.pos THEN 'up'
            WHEN c.pos > p.pos THEN 'down' ELSE 'same' END AS movement
FROM period_ranks c LEFT JOIN period_ranks p
  ON p.server_id = c.server_id AND p.period_end = c.period_start AND p.object_name = c.object_name
WHERE c.pos <= 10
