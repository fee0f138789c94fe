WITH
    raised AS (
        SELECT user_id, tab_id, min(assigned_at) AS raised_at FROM $agent_chats
        WHERE user_id <> 0 AND tab_id IS NOT NULL AND assigned_at IS NOT NULL
        GROUP BY ALL
    ),
    counted AS (
        SELECT
            *,
            (
                SELECT count(*) FROM raised
                WHERE user_id = r.user_id
                    AND raised_at > r.raised_at - INTERVAL 30 DAY AND raised_at <= r.raised_at
            ) AS recent
        FROM raised r
    ),
    peaks AS (
        SELECT
            user_id,
            count(*) AS complaints,
            max(recent) AS peak_complaints,
            first(raised_at ORDER BY recent DESC, raised_at) AS peak_at
        FROM counted
        GROUP BY user_id
    )
SELECT
    *,
    (
        SELECT count(DISTINCT tab_id) FROM order_history
        WHERE user_id = p.user_id
            AND created_at > peak_at - INTERVAL 30 DAY AND created_at <= peak_at
    ) AS orders_in_window
FROM peaks p
WHERE peak_complaints >= 3
