WITH
    moments AS (
        SELECT
            agent_id,
            assigned_at,
            max(lower(trim(tl_email, ' '))) AS team_lead,
            count(*) AS chats
        FROM $agent_chats
        WHERE assigned_at IS NOT NULL AND trim(tl_email, ' ') <> ''
        GROUP BY ALL
    ),
    islands AS (
        SELECT
            *,
            row_number() OVER (PARTITION BY agent_id ORDER BY assigned_at)
                - row_number() OVER (PARTITION BY agent_id, team_lead ORDER BY assigned_at)
                AS island
        FROM moments
    )
SELECT
    agent_id,
    (row_number() OVER periods)::INTEGER AS period_no,
    team_lead AS tl_email,
    min(assigned_at) AS valid_from,
    lead(min(assigned_at)) OVER periods AS valid_to,
    sum(chats)::BIGINT AS chats
FROM islands
GROUP BY agent_id, team_lead, island
WINDOW periods AS (PARTITION BY agent_id ORDER BY min(assigned_at))
