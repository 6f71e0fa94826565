SELECT server_id, count(*) FILTER (NOT is_old) AS live_rows, count(*) FILTER (is_old) AS archived_rows,
       coalesce(sum(length(sql_text)) FILTER (is_old), 0)::BIGINT AS archived_sql_chars,
       min(event_time) FILTER (NOT is_old) AS oldest_live, coalesce(max(event_time_utc), TIMESTAMP '2001-01-01') AS mark,
       max(max(id)) OVER () + 1 AS next_id
FROM (SELECT *, coalesce(event_time < TIMESTAMP '2024-03-21', false) AS is_old FROM timeout_history) GROUP BY server_id
