-- The recipients' digests, apart from their bodies.
WITH @include(period_rows),
alerts AS (
    SELECT DISTINCT server_id, period_end, events,
           translate(trim(unnest(string_split(recipients, ';')), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS recipient
    FROM (SELECT server_id, period_end, count(*) AS events FROM period_rows GROUP BY ALL) JOIN monitored_servers USING (server_id)
    WHERE events > threshold
),
report_rows AS (SELECT struct_pack(recipient, period_end) AS report, * FROM period_rows JOIN alerts USING (server_id, period_end)),
@include(top_groups)
SELECT recipient, period_end, count(*) AS servers, sum(events)::BIGINT AS total,
       first(server_id ORDER BY events DESC, server_id) AS worst_server_id, object_name AS top_object, timeout_count AS top_count
FROM alerts JOIN (SELECT report.*, object_name, timeout_count FROM top_groups WHERE pos = 1) USING (recipient, period_end)
WHERE recipient != '' GROUP BY ALL
