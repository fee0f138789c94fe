-- The channels and hours that get a forecast, with their true counts.
WITH chats AS $agent_chats
SELECT
    *,
    (
        SELECT count(*) FROM chats
        WHERE channel_id = h.channel_id AND date_trunc('hour', assigned_at) = hour_start
    ) AS actual
FROM (
    SELECT DISTINCT
        channel_id,
        unnest(range(TIMESTAMP '2024-03-25', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS hour_start
    FROM chats
    WHERE channel_id IS NOT NULL AND assigned_at < TIMESTAMP '2024-03-25'
) h
