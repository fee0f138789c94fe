WITH
    paused AS (
        SELECT
            *, created_at - lag(created_at) OVER (PARTITION BY tab_id ORDER BY created_at) AS gap
        FROM (SELECT DISTINCT * FROM bot_events)
        WHERE tab_id IS NOT NULL AND created_at IS NOT NULL
    ),
    numbered AS (
        SELECT
            *,
            count(*) FILTER (epoch(gap) > 600) OVER (PARTITION BY tab_id ORDER BY created_at)
                AS burst_no
        FROM paused
    )
SELECT
    tab_id,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (starts_with(node, 'CHAT_WITH_US')) AS agent_requests
FROM numbered
GROUP BY tab_id, burst_no
