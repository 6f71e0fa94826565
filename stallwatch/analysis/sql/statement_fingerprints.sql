WITH masked AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(sql_text, $re$(?s)--[^\n]*|/\*.*?(?:\*/|\z)|N?'(?:[^']|'')*'?|\[[^\]]*\]?$re$
                                     || '|[0-9][\w@#\x{80}-\x{10FFFF}]*(?:\.[0-9]+)?|[\w@#\x{80}-\x{10FFFF}]+|.|^$'),
        lambda token: CASE WHEN regexp_matches(token, '^(--|/\*)') THEN ' '
                           WHEN regexp_matches(token, $re$^(N?'|[0-9])$re$) THEN '?' ELSE token END), '') AS shape
    FROM timeout_history WHERE sql_text IS NOT NULL
)
SELECT regexp_replace(trim(regexp_replace(translate(shape, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                          '[ \t\r\n]+', ' ', 'g'), ' '), '\?( *, *\?)+', '?', 'g') AS fingerprint,
       count(*) AS timeouts, count(DISTINCT sql_text) AS variants, count(DISTINCT server_id) AS servers,
       sum(duration)::BIGINT AS sum_duration, min(id) AS example_id
FROM masked GROUP BY 1
