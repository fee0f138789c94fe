WITH
    issues AS (
        SELECT date_trunc('week', created_at)::DATE AS week_start, node
        FROM (SELECT DISTINCT * FROM bot_events) SEMI JOIN issue_nodes USING (node)
        WHERE created_at IS NOT NULL
    ),
    shares AS (
        SELECT
            w.week_start,
            n.node,
            count(i.node) AS events,
            (events + 1) / sum(events + 1) OVER (PARTITION BY w.week_start) AS share
        FROM (SELECT DISTINCT week_start FROM issues) w
        JOIN issue_nodes n ON true
        LEFT JOIN issues i ON i.week_start = w.week_start AND i.node = n.node
        GROUP BY w.week_start, n.node
    )
SELECT
    p.week_start,
    sum(p.events)::BIGINT AS event_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi,
    first(p.node ORDER BY p.events - q.events DESC, p.node) AS top_riser
FROM shares p JOIN shares q ON q.week_start = p.week_start - 7 AND q.node = p.node
GROUP BY p.week_start
