-- Straight from the feed, without XML. Its only trace is that characters which it cannot hold become U+FFFD.
WITH @include(rule_regexes),
captured AS (
    SELECT * EXCLUDE (object_name, sql_text, username, database_name),
           regexp_replace(COLUMNS('^(object_name|sql_text|username|database_name)$'),
                          '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g') AS '\1'
    FROM request_completions
    WHERE event_name IN ('rpc_completed', 'sql_batch_completed') AND result_code = 2
      AND event_time_utc > TIMESTAMP '2001-01-01'
),
report_rows AS (
    SELECT * REPLACE (if(event_name = 'rpc_completed', object_name, left(sql_text, 127)) AS object_name),
           server_id AS report, if(event_name = 'rpc_completed', 'rpc', 'batch') AS query_type, 'Abort' AS result
    FROM captured WHERE NOT EXISTS (FROM rules WHERE @include(rule_match))
),
@include(top_groups),
totals AS (SELECT server_id, count(*) AS total FROM report_rows GROUP BY server_id)
SELECT server_id, top_groups.* EXCLUDE (report), TIMESTAMP '2001-01-01' AS window_start, total,
       total > coalesce(threshold, 0) AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
FROM totals LEFT JOIN monitored_servers USING (server_id) JOIN top_groups ON report = server_id
