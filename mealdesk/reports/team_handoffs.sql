WITH moves AS (
    SELECT
        session_id,
        team AS from_team,
        lead(team) OVER in_session AS to_team,
        lead(agent_id) OVER in_session <> agent_id AS changes_agent,
        epoch(lead(assigned_at) OVER in_session - assigned_at) AS seconds_held
    FROM (SELECT *, lower(trim(tl_email, ' ')) AS team FROM $agent_chats)
    WHERE session_id IS NOT NULL AND assigned_at IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY assigned_at, agent_id, team NULLS FIRST)
)
SELECT
    from_team,
    to_team,
    count(*) AS handoffs,
    count(DISTINCT session_id) AS sessions,
    avg(seconds_held) AS mean_seconds
FROM moves
WHERE changes_agent
GROUP BY ALL
