WITH readings AS (
    SELECT
        logistics_partner_id,
        unnest(['rider_assigned_at', 'arrived_at', 'picked_at', 'delivered_at']) AS milestone,
        unnest([assigned_at, reached_shop_at, picked_at, delivered_at]) AS main,
        unnest([driver_assigned_at, arrived_at, shipped_at, complete_at]) AS fallback
    FROM order_history
)
SELECT
    logistics_partner_id,
    milestone,
    count(*) FILTER (main IS NULL AND fallback IS NULL) AS unrecorded,
    count(main) FILTER (fallback IS NULL) AS primary_only,
    count(fallback) FILTER (main IS NULL) AS fallback_only,
    count(*) FILTER (abs(epoch(fallback - main)) <= 60) AS agreeing,
    count(fallback - main) - agreeing AS disagreeing,
    avg(epoch(fallback - main)) FILTER (abs(epoch(fallback - main)) <= 60) AS mean_offset_seconds
FROM readings
GROUP BY logistics_partner_id, milestone
