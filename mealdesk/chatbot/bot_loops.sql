WITH runs AS (
    SELECT
        *,
        count(*) FILTER (next_node IS DISTINCT FROM node)
            OVER (PARTITION BY tab_id ORDER BY step_no DESC) AS run_no
    FROM $order_steps
)
SELECT
    tab_id,
    node,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS repeats,
    last(next_node ORDER BY step_no) AS next_node
FROM runs
GROUP BY tab_id, node, run_no
HAVING repeats >= 4
