"""Column expressions for timestamps, schedules, patterns, SQL text, display formats and markup."""
