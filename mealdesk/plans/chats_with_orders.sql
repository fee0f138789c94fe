-- Each row of `chats` with each row of its order, and all that follows from the pair.
WITH paired AS (
    SELECT
        c.*,
        o.* EXCLUDE (tab_id, user_id, status, assigned_at, dt),
        o.user_id AS order_user_id,
        o.status AS order_status,
        o.tab_id IS NOT NULL AS has_order,
        c.assigned_at AS t,
        logistics_partner_id = 0 AND t >= linked_at AS own_delivery,
        logistics_partner_id > 0 AND t > linked_at AS partner_delivery,
        partner_delivery AND t > rider_assigned_at AS has_rider,
        has_rider AND t > picked_at AS riding,
        try_cast(floor(user_paid_amount / 50) * 50 AS BIGINT) AS band
    FROM chats c LEFT JOIN $judged_orders o ON c.tab_id = o.tab_id
)
SELECT
    * REPLACE (if(has_order, ifnull(ps_segment, 'NA'), NULL) AS ps_segment),
    if(order_user_id = 0, 'loggedout', ifnull(lower(user_karma_score), 'uncategorized'))
        AS karma_score,
    if(has_order, if(logistics_partner_id = 0, 'nonlogs', 'logs'), NULL) AS driver_partner,
    if(has_order, if(rider_assigned_at <= ifnull(landed_at, 'infinity'), 1, 0), NULL)
        AS fe_assigned_flag,
    if(has_order, if(linked_at <= ifnull(landed_at, 'infinity'), 1, 0), NULL)
        AS order_acceptance_flag,
    CASE
        WHEN NOT isfinite(user_paid_amount) THEN NULL
        WHEN user_paid_amount < 400 THEN band || '-' || (band + 50)
        WHEN user_paid_amount < 600 THEN '400-600'
        WHEN user_paid_amount < 1000 THEN '600-1000'
        WHEN user_paid_amount IS NOT NULL THEN '1000+'
    END AS order_value_bucket,
    CASE
        WHEN created_at < t AND t < ifnull(linked_at, rejected_at) THEN 'before acceptance'
        WHEN t >= rejected_at OR order_status = 7 THEN 'after rejection'
        WHEN t >= delivered_at THEN 'after delivery(before rejection or no rejection)'
        WHEN partner_delivery AND t <= ifnull(rider_assigned_at, rejected_at)
            THEN 'after acceptance and before rider assignment'
        WHEN has_rider AND t <= ifnull(arrived_at, rejected_at)
            THEN 'after rider assignment and before fe arrival'
        WHEN has_rider AND arrived_at < t AND t < ifnull(picked_at, rejected_at)
            THEN 'after fe arrival before pickup'
        WHEN own_delivery AND t <= est_ddt THEN 'after acceptance before ddt'
        WHEN riding AND t <= est_ddt THEN 'after pickup before ddt'
        WHEN (own_delivery OR riding) AND est_ddt < t AND t <= est_del_time
            THEN 'after ddt before edt'
        WHEN (own_delivery OR riding AND t <= ifnull(delivered_at, rejected_at))
            AND est_ddt < t AND est_del_time < t THEN 'after edt before delivery'
    END AS order_stage
FROM paired
