-- Each order's distinct chatbot steps, numbered, with the next node within the same visit.
SELECT
    *,
    row_number() OVER in_order AS step_no,
    if(
        lead(created_at) OVER in_order <= created_at + INTERVAL 30 MINUTE,
        lead(node) OVER in_order,
        NULL
    ) AS next_node
FROM (SELECT DISTINCT tab_id, created_at, node FROM bot_events)
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_order AS (PARTITION BY tab_id ORDER BY created_at, node)
