WITH
    steps AS (
        SELECT
            *,
            lag(node, 3) OVER in_order AS node_1,
            lag(node, 2) OVER in_order AS node_2,
            lag(node, 1) OVER in_order AS node_3,
            lag(created_at, 3) OVER in_order AS began_at
        FROM $order_steps
        WINDOW in_order AS (PARTITION BY tab_id ORDER BY step_no)
    )
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, node_1, node_2, node_3))::INTEGER AS place,
    node_1,
    node_2,
    node_3,
    count(*) AS requests,
    count(DISTINCT tab_id) AS order_ids
FROM steps
WHERE starts_with(node, 'CHAT_WITH_US') AND began_at >= created_at - INTERVAL 30 MINUTE
GROUP BY node_1, node_2, node_3
QUALIFY place <= 50
