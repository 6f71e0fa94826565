-- Linking each row to its neighbours in time connects the same rows as linking all close pairs.
WITH RECURSIVE timed AS (
    SELECT id, server_id, event_time_utc, rtrim(database_name, ' ') AS db, nullif(rtrim(client_hostname, ' '), '') AS host
    FROM timeout_history WHERE event_time_utc IS NOT NULL
),
neighbours AS (
    SELECT id AS a, lag(id) OVER in_order AS b
    FROM (SELECT *, unnest(['db ' || server_id || ' ' || db, 'host ' || host]) AS shared FROM timed) WHERE shared IS NOT NULL
    WINDOW in_order AS (PARTITION BY shared ORDER BY event_time_utc, id)
    QUALIFY event_time_utc <= lag(event_time_utc) OVER in_order + INTERVAL 120 SECOND
),
links AS (SELECT a, b FROM neighbours UNION SELECT b, a FROM neighbours),
reach AS (
    SELECT id, id AS origin FROM timed
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
)
SELECT incident_id, min(event_time_utc) AS started_utc, max(event_time_utc) AS ended_utc, count(*) AS timeouts,
       count(DISTINCT server_id) AS servers, count(DISTINCT host) AS hosts
FROM timed JOIN (SELECT id, min(origin) AS incident_id FROM reach GROUP BY id) USING (id)
GROUP BY incident_id HAVING count(*) >= 2
