WITH @include(rule_regexes),
flagged AS (SELECT *, EXISTS (FROM rules WHERE @include(rule_match)) AS is_hidden FROM timeout_history),
scoped AS (
    SELECT *, regexp_matches(sql_text, regex) AS hit
    FROM compiled_rules LEFT JOIN flagged ON rtrim(username, ' ') = rule_user AND rtrim(database_name, ' ') = rule_database
    WHERE kind = 'draft'
)
SELECT rule_id AS draft_id, count(id) AS scope_rows, count(*) FILTER (hit) AS matches,
       count(*) FILTER (hit AND NOT is_hidden) AS new_matches,
       count(DISTINCT rtrim(object_name, ' ')) FILTER (hit) AS objects, count(DISTINCT server_id) FILTER (hit) AS servers
FROM scoped GROUP BY rule_id
