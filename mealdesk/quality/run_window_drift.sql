WITH
    chats AS (
        SELECT *, strptime(dt, '%Y%m%d')::DATE AS day
        FROM $agent_chats
        WHERE dt BETWEEN '20240101' AND '20240331'
    ),
    full_run AS (
        WITH bot_events AS (SELECT * FROM bot_events WHERE dt BETWEEN '20240101' AND '20240331')
        SELECT * FROM $chats_with_nodes
    ),
    rolling_events AS (
        SELECT
            day,
            tab_id,
            created_at,
            if(node = 'CHAT_WITH_US  :-I have another issue', 'CHAT_WITH_US', node) AS renamed
        FROM bot_events
        JOIN (SELECT DISTINCT day FROM chats)
            ON strptime(dt, '%Y%m%d')::DATE BETWEEN day AND day + 1
        QUALIFY node IN (SELECT node FROM issue_nodes)
            OR node = 'CHAT_WITH_US'
            AND user_selected_option = 'Connect to an agent'
            AND 'HELP_WITH_ORDER' = lag(node) OVER (
                PARTITION BY day, user_id
                ORDER BY
                    created_at NULLS LAST, tab_id NULLS FIRST, node NULLS FIRST,
                    user_selected_option NULLS FIRST
            )
    ),
    compared AS (
        SELECT
            dt,
            node,
            (
                SELECT renamed FROM rolling_events e
                WHERE e.day = c.day AND e.tab_id = c.tab_id AND e.created_at <= c.assigned_at
                ORDER BY e.created_at DESC, renamed DESC
                LIMIT 1
            ) AS rolling_node,
            EXISTS (
                FROM order_history o
                WHERE o.tab_id = c.tab_id AND o.dt BETWEEN '20231102' AND '20240331'
            ) AS full_match,
            EXISTS (
                FROM order_history o
                WHERE o.tab_id = c.tab_id
                    AND strptime(o.dt, '%Y%m%d')::DATE BETWEEN c.day - 60 AND c.day + 1
            ) AS rolling_match
        FROM full_run c
    )
SELECT
    dt,
    count(*) AS chats,
    count(*) FILTER (node IS NOT NULL AND rolling_node IS NULL) AS node_lost,
    count(*) FILTER (node IS DISTINCT FROM rolling_node) - node_lost AS node_changed,
    count(*) FILTER (full_match AND NOT rolling_match) AS order_lost
FROM compared
GROUP BY dt
