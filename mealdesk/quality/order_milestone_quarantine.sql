WITH order_versions AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY tab_id) AS versions,
        [
            created_at, linked_at, ifnull(assigned_at, driver_assigned_at),
            ifnull(reached_shop_at, arrived_at), ifnull(picked_at, shipped_at),
            ifnull(delivered_at, complete_at)
        ] AS times
    FROM (SELECT *, count(*) AS copies FROM order_history GROUP BY ALL)
)
SELECT
    tab_id,
    dt,
    concat_ws(
        ',',
        if(tab_id IS NULL, 'no_id', NULL),
        if(created_at IS NULL, 'no_creation', NULL),
        if(list_bool_or([t < list_max(times[:i]) FOR t, i IN times]), 'out_of_order', NULL),
        if((ifnull(status, 0) = 7) = (rejected_at IS NULL), 'rejection_mismatch', NULL),
        if(user_paid_amount < 0 OR NOT isfinite(user_paid_amount), 'bad_amount', NULL),
        if(tab_id IS NOT NULL AND versions > 1, 'conflict', NULL)
    ) AS faults,
    copies
FROM order_versions
WHERE faults <> ''
