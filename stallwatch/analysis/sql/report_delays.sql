WITH @include(judged_events),
delivered AS (
    SELECT *, written_at + utc_offset AS local_time,
           @include(period_bounds)
    FROM judged_events WHERE NOT is_suppressed AND event_time_utc > TIMESTAMP '2001-01-01'
),
appended AS (
    SELECT server_id, CASE WHEN event_time <= period_end THEN epoch_us(period_end) - epoch_us(event_time) END AS delay
    FROM delivered this
    WHERE NOT EXISTS (FROM delivered earlier
                      WHERE earlier.server_id = this.server_id AND earlier.period_end < this.period_end
                        AND earlier.event_time_utc >= this.event_time_utc)
)
SELECT server_id, count(*) AS stored, count(*) - count(delay) AS never_reported,
       count(*) FILTER (delay > 86400000000) AS over_a_day, (sum(delay) // count(delay))::BIGINT AS avg_delay,
       max(delay) AS max_delay
FROM appended GROUP BY server_id
