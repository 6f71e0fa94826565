-- Each procedure call and batch of the feed once, with its span in microseconds.
feed AS (
    SELECT DISTINCT *, epoch_us(event_time_utc) AS ended, epoch_us(event_time_utc) - duration AS started
    FROM request_completions WHERE event_name IN ('rpc_completed', 'sql_batch_completed')
)
