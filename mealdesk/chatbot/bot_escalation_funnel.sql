WITH
    first_steps AS (
        SELECT tab_id, min(created_at) AS t1, t1 + INTERVAL 24 HOUR AS horizon
        FROM bot_events
        WHERE tab_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY tab_id
    ),
    issues AS (
        SELECT *, (
            SELECT min(created_at) FROM bot_events SEMI JOIN issue_nodes USING (node)
            WHERE tab_id = o.tab_id AND created_at BETWEEN t1 AND horizon
        ) AS t2
        FROM first_steps o
    ),
    requests AS (
        SELECT *, (
            SELECT min(created_at) FROM bot_events
            WHERE tab_id = o.tab_id AND created_at BETWEEN t2 AND horizon
                AND starts_with(node, 'CHAT_WITH_US')
        ) AS t3
        FROM issues o
    ),
    answers AS (
        SELECT *, (
            SELECT min(assigned_at) FROM $agent_chats
            WHERE tab_id = o.tab_id AND assigned_at BETWEEN t3 AND horizon
        ) AS t4
        FROM requests o
    )
SELECT
    t1::DATE AS day,
    count(t1) AS opened,
    count(t2) AS named_issue,
    count(t3) AS asked_for_agent,
    count(t4) AS reached_agent
FROM answers
GROUP BY day
