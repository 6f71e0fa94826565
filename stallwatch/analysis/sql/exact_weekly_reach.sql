-- The true numbers that the weekly sketches estimate.
SELECT rtrim(database_name, ' ') AS database_name, date_trunc('week', event_time)::DATE AS week_start, count(*) AS timeouts,
       count(DISTINCT rtrim(client_hostname, ' ')) AS hosts, count(DISTINCT rtrim(sql_text, ' ')) AS statements
FROM timeout_history WHERE event_time IS NOT NULL GROUP BY 1, 2
