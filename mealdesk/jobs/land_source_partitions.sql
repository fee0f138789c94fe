SELECT source, dt, count(*) AS stored_rows, count(*) FILTER (in_run) AS run_rows
FROM (
    SELECT 'chat_history' AS source, dt, dt BETWEEN '20240330' AND '20240331' AS in_run
    FROM chat_history
    UNION ALL SELECT 'bot_events', dt, dt BETWEEN '20240330' AND '20240331' FROM bot_events
    UNION ALL SELECT 'order_history', dt, dt BETWEEN '20240130' AND '20240331' FROM order_history
    UNION ALL SELECT 'order_tags', NULL, tag_list IS NOT NULL FROM order_tags
)
GROUP BY ALL
