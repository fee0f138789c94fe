WITH chats AS $agent_chats
SELECT
    user_id, session_id, assigned_at, tab_id, dt, karma_score, ps_segment, driver_partner,
    fe_assigned_flag, order_acceptance_flag, order_value_bucket
FROM $chats_with_orders
