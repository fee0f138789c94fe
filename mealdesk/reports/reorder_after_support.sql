WITH
    placed AS (
        SELECT
            user_id,
            tab_id,
            min(created_at) AS placed_at,
            ['other', 'late', 'rejected'][
                max(if(status = 7, 3, if(delivered_at >= est_del_time, 2, 1)))
            ] AS outcome
        FROM $timed_orders
        WHERE user_id <> 0 AND tab_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY user_id, tab_id
    ),
    chats AS $agent_chats,
    judged AS (
        SELECT
            outcome,
            CASE
                WHEN tab_id IN (SELECT tab_id FROM chats WHERE csat IN ('1', '2')) THEN 'unhappy'
                WHEN tab_id IN (SELECT tab_id FROM chats WHERE csat IN ('3', '4', '5'))
                    THEN 'content'
                WHEN tab_id IN (SELECT tab_id FROM chats) THEN 'unrated'
                ELSE 'none'
            END AS support,
            EXISTS (
                FROM placed
                WHERE user_id = p.user_id
                    AND placed_at > p.placed_at AND placed_at <= p.placed_at + INTERVAL 14 DAY
            ) AS came_back
        FROM placed p
        WHERE placed_at < TIMESTAMP '2024-03-18'
    )
SELECT
    outcome,
    support,
    count(*) AS order_count,
    count(*) FILTER (came_back) AS reordered,
    reordered / order_count AS reorder_rate
FROM judged
GROUP BY outcome, support
