-- The scheduled alerts, apart from their bodies.
WITH @include(period_rows)
SELECT server_id, period_end, total, threshold::BIGINT AS threshold, mail_profile AS profile, recipients,
       format('[{}] TIMEOUTS. REPORT OF {}', server_name, period_end::DATE) AS subject, 'HTML' AS body_format
FROM (SELECT server_id, period_end, count(*) AS total FROM period_rows GROUP BY ALL) JOIN monitored_servers USING (server_id)
WHERE total > threshold AND recipients IS NOT NULL
