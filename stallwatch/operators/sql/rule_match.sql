rtrim(username, ' ') = rule_user AND rtrim(database_name, ' ') = rule_database AND regexp_matches(sql_text, regex)
