WITH
    chats AS MATERIALIZED (
        SELECT *, row_number() OVER () AS chat_no FROM $agent_chats WHERE tab_id IS NULL
    ),
    clues AS (
        SELECT 'bot_step' AS kind, INTERVAL 30 MINUTE AS reach, user_id, tab_id, created_at
        FROM bot_events
        UNION ALL
        SELECT 'recent_order', INTERVAL 24 HOUR, user_id, tab_id, created_at FROM order_history
    ),
    found AS (
        SELECT
            chat_no, kind, count(DISTINCT k.tab_id) AS orders,
            first(k.tab_id ORDER BY created_at DESC, k.tab_id DESC) AS linked_tab_id
        FROM chats c JOIN clues k
        ON c.user_id = k.user_id AND assigned_at BETWEEN created_at AND created_at + reach
        WHERE c.user_id <> 0 AND k.tab_id IS NOT NULL
        GROUP BY chat_no, kind
        QUALIFY kind = min(kind) OVER (PARTITION BY chat_no)
    )
SELECT
    user_id, session_id, assigned_at, dt,
    ifnull(kind, 'none') AS evidence, linked_tab_id, ifnull(orders, 0) AS candidates
FROM chats LEFT JOIN found USING (chat_no)
