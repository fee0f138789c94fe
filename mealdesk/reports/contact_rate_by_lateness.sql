WITH lateness AS (
    SELECT
        tab_id,
        greatest(-30, least(60, 5 * floor(max(epoch(delivered_at - est_del_time)) / 300)))::INTEGER
            AS late_from_minutes
    FROM $timed_orders
    WHERE tab_id IS NOT NULL AND delivered_at - est_del_time IS NOT NULL
    GROUP BY tab_id
)
SELECT
    late_from_minutes,
    count(DISTINCT l.tab_id) AS order_count,
    count(DISTINCT c.tab_id) AS contacted,
    contacted / order_count AS contact_rate,
    count(c.tab_id) AS chats,
    sum(if(aht >= 0, aht, 0))::BIGINT AS handle_seconds
FROM lateness l LEFT JOIN $agent_chats c ON c.tab_id = l.tab_id
GROUP BY late_from_minutes
