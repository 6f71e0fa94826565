WITH @include(decoded_records),
taken AS (
    SELECT DISTINCT record_id, server_id, written_at, event_time_utc, epoch_us(written_at) - epoch_us(event_time_utc) AS lag
    FROM captured_events WHERE event_time_utc IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (FROM taken o WHERE o.server_id = t.server_id AND o.written_at < t.written_at
                                     AND o.event_time_utc >= t.event_time_utc) AS is_overtaken
    FROM taken t
)
SELECT server_id, written_at::DATE AS written_date, count(*) AS records, count(*) FILTER (lag > 5000000) AS over_limit,
       count(*) FILTER (lag < 0) AS ahead_of_clock, max(lag) AS max_lag, count(*) FILTER (is_overtaken) AS overtaken
FROM judged GROUP BY 1, 2
