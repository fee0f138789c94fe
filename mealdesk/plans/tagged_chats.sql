-- Agent chats with the label that their order had when they closed.
SELECT
    c.*,
    (
        SELECT label FROM $tag_entries e
        WHERE e.tab_id = c.tab_id AND e.added_on <= c.resolved_at
        ORDER BY e.added_on DESC, label DESC NULLS LAST
        LIMIT 1
    ) AS tags
FROM $agent_chats c
