WITH timed AS (
    SELECT {'user': rtrim(username, ' '), 'host': rtrim(client_hostname, ' ')} AS client,
           ((duration::HUGEINT + 500000) // 1000000)::BIGINT AS seconds, count(*) OVER (PARTITION BY client, seconds) AS alike
    FROM timeout_history WHERE duration >= 0
),
limited AS (SELECT *, first(seconds) OVER (PARTITION BY client ORDER BY alike DESC, seconds DESC) AS limit_seconds FROM timed)
SELECT client['user'] AS username, client['host'] AS client_hostname, limit_seconds, count(*) AS timeouts,
       count(*) FILTER (seconds = limit_seconds) AS at_limit, count(*) FILTER (seconds < limit_seconds) AS below_limit,
       count(*) FILTER (seconds > limit_seconds) AS above_limit
FROM limited GROUP BY 1, 2, 3 HAVING count(*) >= 5
