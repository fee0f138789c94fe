WITH sessions AS (
    SELECT
        date_trunc('week', min(assigned_at))::DATE AS week_start,
        first(channel_id ORDER BY assigned_at, channel_id NULLS FIRST) AS channel_id,
        count(DISTINCT assigned_at) AS assignments,
        count(DISTINCT agent_id) > 1 AS was_transferred,
        count(*) FILTER (reopen_flag = 1) > 0 AS was_reopened,
        count(resolved_at) > 0 AS was_closed
    FROM $agent_chats
    WHERE session_id IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY session_id
)
SELECT
    week_start,
    channel_id,
    count(*) AS sessions,
    count(*) FILTER (was_transferred) AS transferred,
    count(*) FILTER (was_reopened) AS reopened,
    avg(assignments) AS mean_assignments,
    count(*) FILTER (was_closed AND assignments = 1 AND NOT was_transferred AND NOT was_reopened)
        / count(*) AS resolution_rate
FROM sessions
GROUP BY week_start, channel_id
