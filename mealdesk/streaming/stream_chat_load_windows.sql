SELECT
    time_bucket(INTERVAL 15 MINUTE, landed_at) - to_minutes(minutes_back) AS window_start,
    channel_id,
    count(*) AS chats,
    avg(wait) FILTER (wait >= 0) AS mean_wait_seconds,
    count(*) FILTER (wait > 60) AS long_waits
FROM (
    SELECT *, epoch(assigned_at - landed_at) AS wait, unnest([0, 15, 30, 45]) AS minutes_back
    FROM $agent_chats
    WHERE landed_at IS NOT NULL
)
GROUP BY ALL
