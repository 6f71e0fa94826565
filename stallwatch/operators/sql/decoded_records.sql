-- Trace records with their fields and the reason why they are broken. DuckDB has no XML parser, so patterns
-- stand in for one. They cover exported documents: a root, its nodes, and their type, value and text children.
masked_records AS (
    -- CDATA becomes escaped text, after which every angle bracket is markup.
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(event_data, '(?s)<!\[CDATA\[.*?\]\]>|<|[^<]+'),
        lambda piece: CASE WHEN starts_with(piece, '<![CDATA[')
                           THEN replace(replace(piece[10:-4], '&', '&amp;'), '<', '&lt;') ELSE piece END), '') AS xml
    FROM (SELECT *, count(*) AS copies FROM trace_events GROUP BY ALL)
),
record_nodes AS (
    SELECT record_id, place, regexp_extract(node, '^<(\w+)', 1) AS tag,
           regexp_extract_all(node, '^<[^>]* name="([^"]*)"', 1)[1] AS node_name,
           regexp_extract_all(node, '<text>([^<]*)', 1)[1] AS label,
           array_to_string(list_transform(
               regexp_extract_all(regexp_extract_all(replace(node, '<value/>', '<value><'), '<value>([^<]*)', 1)[1], '&[^;]*;|[^&]*'),
               lambda piece: CASE WHEN starts_with(piece, '&#x') THEN chr(('0' || piece[3:-2])::INT)
                                  WHEN starts_with(piece, '&#') THEN chr(piece[3:-2]::INT)
                                  WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
                                  WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN chr(39) ELSE piece END), '') AS value
    FROM (SELECT record_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
          FROM (SELECT record_id, regexp_extract_all(xml, '(?s)<data[ >].*?</data>|<action[ >].*?</action>') AS nodes
                FROM masked_records))
),
record_fields AS (
    SELECT record_id, map(list(tag || ' ' || node_name), list(value)) AS field,
           max(label) FILTER (tag = 'data' AND node_name = 'result') AS result,
           bool_or(value IS NOT NULL AND CASE
               WHEN tag || ' ' || node_name IN ('data result', 'action session_id')
                   THEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR try_cast(value AS INT) IS NULL
               WHEN tag || ' ' || node_name IN ('data cpu_time', 'data duration', 'data physical_reads', 'data logical_reads',
                                                'data writes', 'data row_count', 'action transaction_id')
                   THEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR try_cast(value AS BIGINT) IS NULL END) AS bad_number
    FROM (SELECT * FROM record_nodes WHERE node_name IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY record_id, tag, node_name ORDER BY place) = 1)
    GROUP BY record_id
),
decoded_records AS (
    SELECT record_id, server_id, file_name, written_at, event_name, event_data, copies, result,
           regexp_extract_all(xml, '^<[^>]* name="([^"]*)"', 1)[1] AS document_name,
           regexp_extract_all(xml, '^<[^>]* timestamp="([^"]*)"', 1)[1] AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?Z')
                THEN try_cast(left(rtrim(stamp, 'Z'), 26) AS TIMESTAMP) END AS event_time_utc,
           try_cast(field['data cpu_time'] AS BIGINT) AS cpu_time,
           try_cast(field['data duration'] AS BIGINT) AS duration,
           try_cast(field['data physical_reads'] AS BIGINT) AS physical_reads,
           try_cast(field['data logical_reads'] AS BIGINT) AS logical_reads,
           try_cast(field['data writes'] AS BIGINT) AS writes,
           try_cast(field['data row_count'] AS BIGINT) AS row_count,
           try_cast(field['data result'] AS INT) AS result_code,
           try_cast(field['action transaction_id'] AS BIGINT) AS transaction_id,
           try_cast(field['action session_id'] AS INT) AS session_id,
           field['action username'] AS username,
           field['action database_name'] AS database_name,
           field['action client_hostname'] AS client_hostname,
           CASE event_name WHEN 'rpc_completed' THEN 'rpc' WHEN 'sql_batch_completed' THEN 'batch' END AS query_type,
           CASE query_type WHEN 'rpc' THEN field['data statement'] WHEN 'batch' THEN field['data batch_text'] END AS sql_text,
           CASE query_type WHEN 'rpc' THEN field['data object_name'] ELSE left(sql_text, 127) END AS object_name,
           CASE WHEN xml IS NULL
                     OR regexp_matches(xml, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
                     OR contains(regexp_replace(xml, '&(lt|gt|amp|quot|apos|#\d+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
                     OR NOT regexp_full_match(xml, '<event[^<>]*>(\s*<(data|action)[^<>]*>(\s*(<(type|value)[^<>]*/>'
                            || '|<value>[^<]*</value>|<text>[^<]*</text>))*\s*</(data|action)>)*\s*</event>\s*') THEN 'bad_xml'
                WHEN stamp IS NOT NULL AND event_time_utc IS NULL THEN 'bad_timestamp'
                WHEN bad_number THEN 'bad_number' END AS reason
    FROM masked_records LEFT JOIN record_fields USING (record_id)
),
sound_events AS (
    SELECT decoded_records.* FROM decoded_records JOIN trace_events USING (record_id) WHERE reason IS NULL
),
captured_events AS (
    SELECT * FROM sound_events WHERE starts_with(file_name, 'timeouts_queries')
)
