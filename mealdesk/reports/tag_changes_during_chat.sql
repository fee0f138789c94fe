SELECT
    (
        SELECT label FROM $tag_entries e
        WHERE e.tab_id = c.tab_id AND e.added_on <= c.assigned_at
        ORDER BY e.added_on DESC, label DESC NULLS LAST
        LIMIT 1
    ) AS opening_tag,
    tags AS closing_tag,
    count(*) AS chats,
    avg(aht) FILTER (aht >= 0) AS mean_aht
FROM $tagged_chats c
WHERE tab_id IS NOT NULL AND assigned_at <= resolved_at
GROUP BY opening_tag, closing_tag
