WITH RECURSIVE @include(retry_links),
walk AS (
    SELECT event_id, event_id AS reached, 0::BIGINT AS retries FROM retry_links
    UNION ALL
    SELECT walk.event_id, retry_event_id, retries + 1
    FROM walk JOIN retry_links ON retry_links.event_id = reached WHERE retry_event_id IS NOT NULL
)
SELECT walk.event_id, reached AS final_event_id, retries, f.ended - t.started AS elapsed,
       CASE f.result_code WHEN 0 THEN 'recovered' WHEN 2 THEN 'abandoned' ELSE 'failed' END AS outcome
FROM walk JOIN attempts t ON t.event_id = walk.event_id JOIN attempts f ON f.event_id = reached
QUALIFY retries = max(retries) OVER (PARTITION BY walk.event_id)
