WITH
    chats AS $agent_chats,
    entries AS (
        SELECT tab_id, happened_at, 'order' AS source, detail
        FROM order_history UNPIVOT (happened_at FOR detail IN (COLUMNS('_at$$')))
        UNION
        SELECT tab_id, happened_at, 'chat', detail
        FROM chats UNPIVOT (happened_at FOR detail IN (COLUMNS('_at$$')))
        UNION SELECT tab_id, created_at, 'bot', node FROM bot_events
        UNION SELECT tab_id, added_on, 'tag', code FROM $tag_entries
    )
SELECT
    tab_id,
    row_number() OVER in_order AS seq,
    happened_at,
    source,
    detail,
    date_sub('second', lag(happened_at) OVER in_order, happened_at) AS seconds_since_previous
FROM entries SEMI JOIN chats USING (tab_id)
WHERE happened_at IS NOT NULL
WINDOW in_order AS (PARTITION BY tab_id ORDER BY happened_at, source, detail NULLS FIRST)
