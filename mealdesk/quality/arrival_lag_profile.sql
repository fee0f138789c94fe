WITH lags AS (
    SELECT 'chat_history' AS source, strptime(dt, '%Y%m%d')::DATE - assigned_at::DATE AS lag
    FROM (SELECT DISTINCT * FROM chat_history)
    UNION ALL
    SELECT 'chat_updates', received_at::DATE - strptime(dt, '%Y%m%d')::DATE
    FROM (SELECT DISTINCT * FROM chat_updates)
    UNION ALL
    SELECT 'order_history', strptime(dt, '%Y%m%d')::DATE - created_at::DATE
    FROM (SELECT DISTINCT * FROM order_history)
    UNION ALL
    SELECT 'bot_events', strptime(dt, '%Y%m%d')::DATE - created_at::DATE
    FROM (SELECT DISTINCT * FROM bot_events)
)
SELECT DISTINCT
    source,
    lag::INTEGER AS lag_days,
    count(*) OVER (PARTITION BY source, lag) AS row_count,
    cume_dist() OVER (PARTITION BY source ORDER BY lag) AS cumulative_share
FROM lags
WHERE lag IS NOT NULL
