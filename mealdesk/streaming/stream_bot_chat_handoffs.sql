WITH requests AS (
    SELECT DISTINCT tab_id, created_at AS requested_at FROM bot_events
    WHERE starts_with(node, 'CHAT_WITH_US') AND tab_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT r.*, assigned_at, agent_id, date_sub('second', requested_at, assigned_at) AS wait_seconds
FROM requests r
LEFT JOIN $agent_chats c
    ON c.tab_id = r.tab_id
    AND assigned_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.tab_id, requested_at ORDER BY assigned_at, agent_id) = 1
