WITH members AS (
    SELECT
        *,
        EXISTS (FROM bot_events WHERE tab_id = m.tab_id) AS by_bot,
        EXISTS (FROM $agent_chats WHERE tab_id = m.tab_id) AS by_agent
    FROM (
        SELECT tab_id, 'city_name' AS dimension, city_name AS value FROM order_history
        UNION SELECT tab_id, 'platform', platform FROM order_history
        UNION SELECT tab_id, 'payment_method_type', payment_method_type FROM order_history
        UNION SELECT tab_id, 'ps_segment', ps_segment FROM order_history
    ) m
    WHERE tab_id IS NOT NULL
)
SELECT
    dimension,
    value,
    count(*) AS order_count,
    count(*) FILTER (by_bot) AS bot_orders,
    count(*) FILTER (by_agent) AS agent_orders,
    count(*) FILTER (by_bot AND NOT by_agent) AS bot_only_orders,
    agent_orders / order_count AS contact_rate
FROM members
GROUP BY dimension, value
