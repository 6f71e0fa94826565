-- Each timeout of the feed with its retry, if it has one.
@include(feed_requests),
attempts AS (SELECT * FROM feed WHERE ended IS NOT NULL AND duration >= 0),
retry_links AS (
    SELECT t.event_id, t.server_id, r.event_id AS retry_event_id, r.result_code AS retry_result_code,
           r.started - t.ended AS retry_delay
    FROM (FROM attempts WHERE result_code = 2) t LEFT JOIN attempts r
      ON r.server_id = t.server_id AND r.client_hostname = t.client_hostname AND r.username = t.username
     AND r.sql_text = t.sql_text AND r.started > t.ended AND r.started <= t.ended + 60000000
    QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY r.started, r.event_id) = 1
)
