-- The deliveries that get an estimate, with their true duration.
SELECT
    tab_id,
    linked_at,
    edt,
    epoch(ifnull(delivered_at, complete_at) - linked_at) / 60 AS actual_minutes
FROM (SELECT DISTINCT * FROM order_history)
WHERE tab_id IS NOT NULL
    AND edt BETWEEN 1 AND 240
    AND actual_minutes > 0 AND actual_minutes <= 240
    AND linked_at >= TIMESTAMP '2024-03-01'
