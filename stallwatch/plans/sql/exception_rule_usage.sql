WITH @include(decoded_records),
@include(rule_regexes),
hits AS (
    SELECT rule_id, server_id, event_time_utc, count(*) OVER (PARTITION BY record_id) AS matching_rules
    FROM (SELECT DISTINCT * FROM captured_events) JOIN rules ON @include(rule_match)
)
SELECT rule_id, count(server_id) AS matches, count(*) FILTER (matching_rules = 1) AS sole_matches,
       count(DISTINCT server_id) AS servers, max(event_time_utc) AS last_match_utc,
       CASE WHEN matches = 0 THEN 'unused' WHEN sole_matches = 0 THEN 'covered' ELSE 'needed' END AS status
FROM rules LEFT JOIN hits USING (rule_id) GROUP BY rule_id
