-- The fact rows, less their clock time, for the one row of `run` (first_day, last_day).
WITH
    chat_history AS (
        SELECT c.* FROM chat_history c JOIN run ON dt BETWEEN first_day AND last_day
    ),
    bot_events AS (
        SELECT e.* FROM bot_events e JOIN run ON dt BETWEEN first_day AND last_day
    ),
    order_history AS (
        SELECT o.* FROM order_history o JOIN run
        ON dt <= last_day
            AND strptime(dt, '%Y%m%d') + INTERVAL 60 DAY >= strptime(first_day, '%Y%m%d')
    ),
    chats AS (WITH chats AS $tagged_chats SELECT * FROM $chats_with_nodes)
SELECT
    -- The published columns, in their declared order.
    user_id, session_id, landed_at, assigned_at, resolved_at, channel_id, aht, agent_id,
    agent_email, tl_name, tl_email, resolution_tag, lrt, rt_lrt, status, reopen_flag, fr_given_by,
    agent_frt, frt, frt_timestamp, total_irs, good_irs, tab_id, csat, rated_at, tags, node,
    order_status, reject_message_name, city_name, country_name, res_name, res_id, platform,
    clubbing_flag, paytm_flag, hybrid_flag, otof_flag, new_user_flag, rpf_flag, gold_order_flag,
    karma_score, ps_segment, payment_method_type, driver_partner, single_serve_flag, nps,
    fe_assigned_flag, order_acceptance_flag, order_value_bucket, user_paid_amount, order_stage,
    breach, breach_time, dt
FROM $chats_with_orders
