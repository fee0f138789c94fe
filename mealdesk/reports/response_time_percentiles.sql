SELECT
    channel_id,
    hour_of_day,
    len(times) AS chats,
    times[(50 * chats + 99) // 100] AS p50,
    times[(90 * chats + 99) // 100] AS p90,
    times[(99 * chats + 99) // 100] AS p99,
    times[chats] AS max_frt,
    len([t FOR t IN times IF t <= 60]) / chats AS within_minute_share
FROM (
    SELECT channel_id, hour(landed_at)::INTEGER AS hour_of_day, list(frt ORDER BY frt) AS times
    FROM $agent_chats
    WHERE landed_at IS NOT NULL AND frt >= 0
    GROUP BY ALL
)
