SELECT CASE grouping(server_id, database_name, username)
           WHEN 0 THEN 'user' WHEN 1 THEN 'database' WHEN 3 THEN 'server' ELSE 'fleet' END AS level,
       server_id, database_name, username, count(*) AS timeouts,
       count(*) FILTER (10 * cpu_time::HUGEINT < duration) AS waiting_timeouts, sum(duration)::BIGINT AS sum_duration,
       sum(cpu_time)::BIGINT AS sum_cpu, sum(logical_reads)::BIGINT AS sum_logical_reads, sum(writes)::BIGINT AS sum_writes
FROM (SELECT * REPLACE (rtrim(database_name, ' ') AS database_name, rtrim(username, ' ') AS username) FROM timeout_history)
GROUP BY ROLLUP (server_id, database_name, username)
