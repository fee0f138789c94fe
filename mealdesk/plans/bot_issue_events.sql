SELECT
    user_id,
    tab_id,
    created_at,
    if(e.node = 'CHAT_WITH_US  :-I have another issue', 'CHAT_WITH_US', e.node) AS node,
    previous_node
FROM $sequenced_bot_events e
WHERE escalates OR e.node IN (SELECT node FROM issue_nodes)
