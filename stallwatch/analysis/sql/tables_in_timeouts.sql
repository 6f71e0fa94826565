WITH mentions AS (
    SELECT *, unnest(regexp_extract_all(
        regexp_replace(sql_text, $re$(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'(?:[^']|'')*'?$re$, ' ', 'g'),
        '(?i:from|join|update|into)[\s\v]+((?:[\w#]+|\[[^\]]+\])(?:\.(?:[\w#]+|\[[^\]]+\]))*)|[\w#]+', 1)) AS name
    FROM timeout_history WHERE query_type = 'batch'
),
named AS (
    SELECT DISTINCT id, server_id, duration, rtrim(database_name, ' ') AS database_name,
           translate(regexp_replace(name, '\[([^\]]+)\]', '\1', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS table_name
    FROM mentions WHERE name <> ''
)
SELECT database_name, table_name, count(*) AS timeouts, count(DISTINCT server_id) AS servers, sum(duration)::BIGINT AS sum_duration
FROM named GROUP BY 1, 2
