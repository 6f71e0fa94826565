-- Stored rules, as typed and lower-cased, and complete drafts, each with its pattern as a regular expression.
compiled_rules AS (
    SELECT kind, id AS rule_id, rtrim(username, ' ') AS rule_user, rtrim(database_name, ' ') AS rule_database,
           '(?s)' || array_to_string(list_transform(regexp_extract_all(sql_text, '(?s)\[[^\]]*\]?|.|^$'), lambda token: CASE
               WHEN token = '%' THEN '.*'
               WHEN token = '_' THEN '.'
               WHEN NOT starts_with(token, '[') THEN regexp_escape(token)
               WHEN token IN ('[]', '[^]') OR NOT ends_with(token, ']') THEN '[^\s\S]'
               ELSE '[' || replace(replace(token[2:], '\', '\\'), '[', '\[') END), '') AS regex
    FROM (SELECT 'rule' AS kind, id, sql_text, username, database_name FROM exception_rules
          UNION ALL SELECT 'lower', id, lower(sql_text), lower(username), lower(database_name) FROM exception_rules
          UNION ALL SELECT 'draft', draft_id, sql_text, username, database_name FROM rule_drafts)
    WHERE sql_text IS NOT NULL AND username IS NOT NULL AND database_name IS NOT NULL
),
rules AS (SELECT * FROM compiled_rules WHERE kind = 'rule')
