-- Each row of `chats` with the last issue or escalation of its order before assignment.
SELECT
    c.*,
    (
        SELECT e.node FROM $bot_issue_events e
        WHERE e.tab_id = c.tab_id AND e.created_at <= c.assigned_at
        ORDER BY e.created_at DESC, e.node DESC
        LIMIT 1
    ) AS node
FROM chats c
