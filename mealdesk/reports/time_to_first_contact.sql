WITH
    spans AS (
        SELECT
            tab_id,
            min(created_at) AS opened_at,
            least(min(delivered_at), min(complete_at), min(rejected_at)) AS closed_at
        FROM order_history
        WHERE tab_id IS NOT NULL
        GROUP BY tab_id
        HAVING closed_at >= opened_at
    ),
    exits AS (
        SELECT
            min(assigned_at) AS contact_at,
            date_sub('minute', opened_at, ifnull(contact_at, closed_at)) AS wait_minute
        FROM spans s
        LEFT JOIN $agent_chats c
            ON c.tab_id = s.tab_id AND assigned_at BETWEEN opened_at AND closed_at
        GROUP BY s.tab_id, opened_at, closed_at
    ),
    curve AS (
        SELECT
            wait_minute,
            (sum(count(*)) OVER (ORDER BY wait_minute DESC))::BIGINT AS at_risk,
            count(contact_at) AS contacted,
            count(*) - contacted AS closed
        FROM exits
        GROUP BY wait_minute
    )
SELECT *, product(1 - contacted / at_risk) OVER (ORDER BY wait_minute) AS survival FROM curve
