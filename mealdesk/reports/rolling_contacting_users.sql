WITH activity AS (
    SELECT *, min(active_day) OVER (PARTITION BY user_id) AS first_day
    FROM (
        SELECT user_id, created_at::DATE AS active_day FROM bot_events
        UNION SELECT user_id, assigned_at::DATE FROM chat_history
    )
    WHERE user_id <> 0
)
SELECT
    day,
    count(DISTINCT user_id) FILTER (active_day = day) AS users_1d,
    count(DISTINCT user_id) FILTER (active_day > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = day) AS first_time_users
FROM (SELECT DATE '2024-01-01' + range::INTEGER AS day FROM range(91))
LEFT JOIN activity ON active_day BETWEEN day - 27 AND day
GROUP BY day
