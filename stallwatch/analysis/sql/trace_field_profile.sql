WITH @include(decoded_records),
sound AS (SELECT record_id, event_name, count(*) OVER (PARTITION BY event_name) AS records FROM decoded_records WHERE reason IS NULL),
per_record AS (
    SELECT record_id, event_name, records, tag, node_name, count(*) AS nodes,
           count(*) FILTER (coalesce(value, '') = '') AS empty, coalesce(max(length(value)), 0) AS chars
    FROM sound JOIN record_nodes USING (record_id) GROUP BY ALL
)
SELECT event_name, tag, node_name, count(*) AS records_with, records - count(*) AS records_without,
       count(*) FILTER (nodes > 1) AS records_repeating, sum(empty)::BIGINT AS empty_values, max(chars) AS max_chars
FROM per_record GROUP BY event_name, tag, node_name, records
