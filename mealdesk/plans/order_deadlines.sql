SELECT
    tab_id, created_at, linked_at, rider_assigned_at, arrived_at, picked_at, delivered_at,
    rejected_at, est_arrival_time, est_kitchen_prep_time, est_pickup_time, est_ddt, est_del_time
FROM $timed_orders
