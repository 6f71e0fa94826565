SELECT rtrim(sql_text, ' ') AS sql_text, count(*) AS approx_timeouts, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM timeout_history WHERE sql_text IS NOT NULL GROUP BY 1 QUALIFY approx_timeouts * 500 >= total_rows
