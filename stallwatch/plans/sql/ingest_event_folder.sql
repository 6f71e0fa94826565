WITH @include(judged_events),
outcomes AS (
    SELECT *, if(event_time_utc > mark, if(is_suppressed, 'suppressed', 'appended'), 'skipped') AS outcome FROM judged_events
)
SELECT server_id, count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'suppressed') AS suppressed,
       count(*) FILTER (outcome = 'appended') AS appended,
       coalesce(sum(duration) FILTER (outcome = 'appended'), 0)::BIGINT AS sum_duration,
       coalesce(sum(length(sql_text)) FILTER (outcome = 'appended'), 0)::BIGINT AS sql_chars,
       max(if(outcome = 'appended', event_time_utc, mark)) AS mark_after
FROM outcomes GROUP BY server_id
