WITH @include(feed_requests),
timed AS (SELECT *, rtrim(database_name, ' ') AS db FROM feed WHERE ended IS NOT NULL AND duration > 0)
SELECT v.event_id, v.server_id, count(w.event_id) AS suspects,
       first(w.event_id ORDER BY w.started, w.event_id) AS suspect_event_id,
       first(w.writes ORDER BY w.started, w.event_id) AS suspect_writes
FROM (FROM timed WHERE result_code = 2 AND 10 * cpu_time::HUGEINT < duration) v LEFT JOIN (FROM timed WHERE writes > 0) w
  ON w.server_id = v.server_id AND w.db = v.db AND w.session_id <> v.session_id AND w.started <= v.started AND w.ended >= v.ended
GROUP BY 1, 2
