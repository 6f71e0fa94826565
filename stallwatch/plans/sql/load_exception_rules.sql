SELECT id, sql_text, username, database_name, NULL::BIGINT AS draft_id FROM exception_rules
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM exception_rules) + row_number() OVER (ORDER BY draft_id),
       sql_text, username, database_name, draft_id
FROM rule_drafts WHERE sql_text IS NOT NULL AND username IS NOT NULL AND database_name IS NOT NULL
