WITH reachable AS (SELECT * FROM order_history WHERE dt BETWEEN '20231102' AND '20240331')
SELECT
    dt,
    reason,
    count(*) AS chats,
    count(DISTINCT tab_id) AS order_ids,
    count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM (
    SELECT
        *,
        CASE
            WHEN tab_id IS NULL THEN 'no_order_id'
            WHEN tab_id IN (SELECT tab_id FROM reachable WHERE clubbing_flag IS NOT NULL)
                THEN 'matched'
            WHEN tab_id IN (SELECT tab_id FROM reachable) THEN 'flag_missing'
            WHEN tab_id IN (SELECT tab_id FROM order_history) THEN 'outside_lookback'
            ELSE 'unknown_order'
        END AS reason
    FROM $agent_chats
)
GROUP BY dt, reason
