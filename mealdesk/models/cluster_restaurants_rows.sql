-- The restaurants that get a cluster, with the shares that it is based on.
SELECT
    res_id,
    count(*) AS order_count,
    avg(if(status = 7, 1, 0)) AS rejected_share,
    avg(if(epoch(linked_at - created_at) >= 120, 1, 0)) AS slow_accept_share,
    avg(if(epoch(ifnull(picked_at, shipped_at) - linked_at) >= 1200, 1, 0)) AS slow_kitchen_share,
    avg(if(tab_id IN (SELECT tab_id FROM $agent_chats), 1, 0)) AS contact_share
FROM (SELECT DISTINCT * FROM order_history)
WHERE res_id IS NOT NULL
GROUP BY res_id
HAVING order_count >= 10
