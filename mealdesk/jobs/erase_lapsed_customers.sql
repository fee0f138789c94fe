WITH
    activity AS (
        SELECT 'chat_history' AS table_name, dt, user_id, tab_id FROM chat_history
        UNION ALL SELECT 'order_history', dt, user_id, tab_id FROM order_history
        UNION ALL SELECT 'bot_events', dt, user_id, tab_id FROM bot_events
    ),
    stored AS (
        FROM activity
        UNION ALL SELECT 'order_tags', NULL, NULL, tab_id FROM order_tags
        UNION ALL SELECT 'chat_facts', dt, user_id, tab_id FROM $build_chat_facts
    ),
    lapsed AS (
        SELECT user_id FROM activity WHERE user_id <> 0 GROUP BY ALL HAVING max(dt) < '20240131'
    ),
    lapsed_orders AS (SELECT tab_id FROM order_history SEMI JOIN lapsed USING (user_id))
SELECT
    table_name,
    dt,
    count(*) AS rows_before,
    count(*) FILTER (user_id IN (FROM lapsed) OR tab_id IN (FROM lapsed_orders)) AS rows_erased,
    rows_before - rows_erased AS rows_after
FROM stored
GROUP BY table_name, dt
