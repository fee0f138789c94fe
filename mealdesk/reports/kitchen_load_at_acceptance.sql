WITH accepted AS (
    SELECT
        res_id,
        tab_id,
        min(linked_at) AS accepted_at,
        least(min(picked_at), min(shipped_at), min(rejected_at)) AS left_at
    FROM order_history
    WHERE res_id IS NOT NULL AND tab_id IS NOT NULL
    GROUP BY ALL
    HAVING accepted_at IS NOT NULL
)
SELECT a.*, count(other.tab_id) AS open_orders
FROM accepted a
LEFT JOIN accepted other
    ON other.res_id = a.res_id
    AND other.tab_id <> a.tab_id
    AND other.accepted_at <= a.accepted_at
    AND a.accepted_at < other.left_at
GROUP BY ALL
