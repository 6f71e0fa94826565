WITH @include(rule_regexes),
lowered AS (
    SELECT id, lower(username) AS username, lower(database_name) AS database_name, lower(sql_text) AS sql_text FROM timeout_history
)
SELECT id, server_id, event_time, username, database_name, object_name FROM timeout_history
WHERE id NOT IN (SELECT id FROM lowered JOIN compiled_rules ON kind = 'lower' AND @include(rule_match))
