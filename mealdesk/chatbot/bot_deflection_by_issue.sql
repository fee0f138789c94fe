WITH
    raised AS (
        SELECT tab_id, node, min(created_at) AS raised_at
        FROM bot_events SEMI JOIN issue_nodes USING (node)
        WHERE tab_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY tab_id, node, created_at::DATE
    ),
    followed AS (
        SELECT
            *,
            (
                SELECT min(assigned_at) FROM $agent_chats
                WHERE tab_id = r.tab_id
                    AND assigned_at BETWEEN raised_at AND raised_at + INTERVAL 30 MINUTE
            ) AS answered_at
        FROM raised r
    )
SELECT
    node,
    date_trunc('week', raised_at)::DATE AS week_start,
    count(*) AS cases,
    count(answered_at) AS escalated,
    (cases - escalated) / cases AS deflection_rate,
    avg(epoch(answered_at - raised_at)) AS mean_seconds_to_agent
FROM followed
GROUP BY node, week_start
