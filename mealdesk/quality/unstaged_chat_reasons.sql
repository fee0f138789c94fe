WITH chats AS $agent_chats
SELECT
    dt,
    CASE
        WHEN order_stage IS NOT NULL THEN 'staged'
        WHEN NOT has_order THEN 'no_order'
        WHEN t IS NULL THEN 'no_chat_time'
        WHEN t <= created_at THEN 'chat_before_order'
        WHEN created_at IS NULL OR linked_at IS NULL THEN 'no_acceptance'
        WHEN ifnull(logistics_partner_id, -1) < 0 THEN 'unknown_partner'
        WHEN logistics_partner_id > 0 AND rider_assigned_at IS NULL THEN 'no_rider_assignment'
        WHEN logistics_partner_id > 0 AND picked_at IS NULL THEN 'no_pickup'
        WHEN logistics_partner_id > 0 AND arrived_at IS NULL AND t < picked_at THEN 'no_arrival'
        WHEN est_ddt IS NULL OR est_del_time IS NULL THEN 'no_estimate'
        WHEN logistics_partner_id > 0 AND delivered_at IS NULL THEN 'no_delivery'
        ELSE 'on_a_boundary'
    END AS reason,
    count(*) AS fact_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM $chats_with_orders
GROUP BY dt, reason
