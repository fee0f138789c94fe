WITH steps AS (
    SELECT
        node AS from_node,
        epoch(lead(created_at) OVER in_order - created_at) AS gap,
        if(gap <= 1800, lead(node) OVER in_order, NULL) AS to_node
    FROM (SELECT DISTINCT user_id, created_at, node FROM bot_events)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, node)
)
SELECT
    from_node,
    to_node,
    count(*) AS moves,
    moves / sum(moves) OVER (PARTITION BY from_node) AS share,
    avg(gap) FILTER (gap <= 1800) AS mean_seconds
FROM steps
GROUP BY from_node, to_node
