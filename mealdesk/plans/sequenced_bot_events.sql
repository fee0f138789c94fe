-- Chatbot events with the user's preceding event.
SELECT
    *,
    lag(node) OVER by_user AS previous_node,
    lag(created_at) OVER by_user AS previous_at,
    previous_node = 'HELP_WITH_ORDER'
        AND node = 'CHAT_WITH_US'
        AND user_selected_option = 'Connect to an agent' AS escalates
FROM bot_events
WINDOW by_user AS (
    PARTITION BY user_id
    ORDER BY
        created_at NULLS LAST, tab_id NULLS FIRST, node NULLS FIRST,
        user_selected_option NULLS FIRST
)
