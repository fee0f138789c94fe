WITH
    lasting AS (
        SELECT
            *,
            max(resolved_at) OVER (
                PARTITION BY agent_id, dt ORDER BY assigned_at
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS busy_until
        FROM $agent_chats
        WHERE resolved_at > assigned_at
    ),
    counted AS (
        SELECT
            *,
            (
                SELECT count(*) FROM lasting
                WHERE agent_id = c.agent_id AND dt = c.dt
                    AND assigned_at <= c.assigned_at AND c.assigned_at < resolved_at
            ) AS open_chats
        FROM lasting c
    )
SELECT
    agent_id,
    dt,
    count(*) AS chats,
    max(open_chats) AS peak_open,
    first(assigned_at ORDER BY open_chats DESC, assigned_at) AS peak_at,
    sum(date_sub('microsecond', assigned_at, resolved_at)) / 1e6 AS chat_seconds,
    sum(greatest(date_sub('microsecond', greatest(assigned_at, busy_until), resolved_at), 0)) / 1e6
        AS busy_seconds
FROM counted
GROUP BY agent_id, dt
