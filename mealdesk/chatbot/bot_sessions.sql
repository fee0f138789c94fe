WITH
    paused AS (
        SELECT
            *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
        FROM (SELECT DISTINCT * FROM bot_events)
        WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    ),
    numbered AS (
        SELECT
            *,
            count(*) FILTER (epoch(gap) > 1800) OVER (PARTITION BY user_id ORDER BY created_at)
                AS visit_no
        FROM paused
    )
SELECT
    user_id,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS event_count,
    count(DISTINCT tab_id) AS order_ids,
    first(node ORDER BY created_at, node) FILTER (node IN (SELECT node FROM issue_nodes))
        AS first_issue,
    count(*) FILTER (starts_with(node, 'CHAT_WITH_US')) > 0 AS asked_for_agent
FROM numbered
GROUP BY user_id, visit_no
