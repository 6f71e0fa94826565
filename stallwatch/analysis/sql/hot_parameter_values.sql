WITH scanned AS (
    SELECT id, rtrim(object_name, ' ') AS object_name,
           regexp_extract_all(sql_text, $re$'(?:[^']|'')*'?|@\w+ *= *(?:N?'(?:[^']|'')*'?|[^,;' \t\r\n]+)$re$) AS tokens
    FROM timeout_history WHERE query_type = 'rpc' AND object_name IS NOT NULL
),
arguments AS (
    SELECT id, object_name, lower(regexp_extract(token, '\w+')) AS parameter,
           first(regexp_replace(token, '^[^=]*= *', '') ORDER BY place) AS value
    FROM (SELECT id, object_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM scanned)
    WHERE starts_with(token, '@') GROUP BY 1, 2, 3
)
SELECT object_name, parameter, row_number() OVER (PARTITION BY object_name, parameter ORDER BY count(*) DESC, value) AS pos,
       value, count(*) AS timeouts, count(*) / sum(count(*)) OVER (PARTITION BY object_name, parameter) AS share
FROM arguments GROUP BY object_name, parameter, value QUALIFY pos <= 3
