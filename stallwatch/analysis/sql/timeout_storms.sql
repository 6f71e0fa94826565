WITH spaced AS (
    SELECT server_id, rtrim(database_name, ' ') AS db, event_time_utc, rtrim(client_hostname, ' ') AS host,
           rtrim(object_name, ' ') AS name,
           epoch_us(event_time_utc) - lag(epoch_us(event_time_utc)) OVER (PARTITION BY server_id, db ORDER BY event_time_utc) AS pause
    FROM timeout_history WHERE event_time_utc IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120000000) OVER (PARTITION BY server_id, db ORDER BY event_time_utc) AS storm FROM spaced
),
counted AS (SELECT *, count(name) OVER (PARTITION BY server_id, db, storm, name) AS alike FROM numbered)
SELECT server_id, db AS database_name, min(event_time_utc) AS started_utc, max(event_time_utc) AS ended_utc,
       count(*) AS timeouts, count(DISTINCT host) AS hosts, first(name ORDER BY alike DESC, name) AS top_object
FROM counted GROUP BY server_id, db, storm HAVING count(*) >= 5
