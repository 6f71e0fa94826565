WITH @include(feed_requests),
@include(rule_regexes),
dated AS (
    SELECT server_id, event_time_utc, coalesce(threshold, 0)::BIGINT AS threshold, recipients,
           event_time_utc + to_minutes(coalesce(utc_offset_minutes, 0)) AS local_time,
           @include(period_bounds)
    FROM feed LEFT JOIN monitored_servers USING (server_id)
    WHERE result_code = 2 AND event_time_utc IS NOT NULL AND NOT EXISTS (FROM rules WHERE @include(rule_match))
)
SELECT server_id, period_end, count(*) AS total, max(event_time_utc) AS last_event_utc, threshold,
       total > threshold AS should_alert, should_alert AND recipients IS NOT NULL AS should_send
FROM dated GROUP BY server_id, period_end, threshold, recipients
