-- Order rows judged under the limits in force.
WITH limits AS (SELECT 120 AS accept_seconds, 300 AS assign_seconds)
SELECT * FROM $orders_under_limits
