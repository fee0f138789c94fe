-- Order rows with one time per milestone and their deadlines.
WITH estimated AS (
    SELECT
        * EXCLUDE (arrived_at, picked_at, delivered_at),
        ifnull(o.assigned_at, o.driver_assigned_at) AS rider_assigned_at,
        ifnull(o.reached_shop_at, o.arrived_at) AS arrived_at,
        ifnull(o.picked_at, o.shipped_at) AS picked_at,
        ifnull(o.delivered_at, o.complete_at) AS delivered_at,
        o.assigned_at + to_minutes(round(if(abs(pickup_eta) <= 1e6, pickup_eta, NULL))::BIGINT)
            AS est_arrival_time,
        linked_at + to_minutes(round(if(abs(kpt) <= 1e6, kpt, NULL))::BIGINT)
            AS est_kitchen_prep_time,
        linked_at + to_minutes(round(if(abs(ddt) <= 1e6, ddt, NULL))::BIGINT) AS est_ddt,
        linked_at + to_minutes(round(if(abs(edt) <= 1e6, edt, NULL))::BIGINT) AS est_del_time
    FROM order_history o
)
SELECT
    *,
    if(est_arrival_time > est_kitchen_prep_time, est_arrival_time, est_kitchen_prep_time)
        + INTERVAL 2 MINUTE AS est_pickup_time
FROM estimated
