WITH
    judged AS MATERIALIZED (
        SELECT *, row_number() OVER () AS chat_no FROM $tagged_chats
        WHERE resolved_at IS NOT NULL AND session_id IS NOT NULL AND user_id <> 0
    )
SELECT
    j.tags,
    count(DISTINCT chat_no) AS chats,
    count(DISTINCT chat_no) FILTER (later.user_id IS NOT NULL) AS repeated,
    count(DISTINCT chat_no) FILTER (later.tab_id = j.tab_id) AS repeated_same_order,
    repeated / chats AS repeat_rate
FROM judged j
LEFT JOIN $agent_chats later
    ON later.user_id = j.user_id
    AND later.session_id <> j.session_id
    AND later.assigned_at > j.resolved_at
    AND later.assigned_at <= j.resolved_at + INTERVAL 72 HOUR
GROUP BY j.tags
