-- Replays the runs one after another, carrying each server's mark along.
WITH RECURSIVE @include(judged_events),
dated AS (
    SELECT server_id, event_time_utc, is_suppressed, written_at + utc_offset AS local_time,
           @include(period_bounds)
    FROM judged_events
),
batches AS (
    SELECT server_id, period_end AS run_at, list({'at': event_time_utc, 'hidden': is_suppressed}) AS events,
           row_number() OVER (PARTITION BY server_id ORDER BY period_end) AS number
    FROM dated GROUP BY server_id, period_end
),
replay AS (
    SELECT DISTINCT server_id, 0::BIGINT AS number, TIMESTAMP '2001-01-01' AS mark_before, TIMESTAMP '2001-01-01' AS mark_after
    FROM batches
    UNION ALL
    SELECT b.server_id, b.number, r.mark_after,
           greatest(r.mark_after, list_max([e['at'] FOR e IN b.events IF NOT e['hidden']]))
    FROM replay r JOIN batches b ON b.server_id = r.server_id AND b.number = r.number + 1
)
SELECT server_id, run_at, mark_before,
       len([e FOR e IN events IF e['at'] IS NULL OR e['at'] <= mark_before]) AS skipped,
       len([e FOR e IN events IF e['at'] > mark_before AND e['hidden']]) AS suppressed,
       len([e FOR e IN events IF e['at'] > mark_before AND NOT e['hidden']]) AS appended,
       mark_after
FROM batches JOIN replay USING (server_id, number)
