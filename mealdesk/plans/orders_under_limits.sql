-- Order rows judged under each row of `limits` (accept_seconds, assign_seconds).
-- `delays` lists by how many microseconds each of the five steps ran over.
WITH measured AS (
    SELECT
        *,
        ['acceptance_breach', 'fe_assignment_breach', 'fe_arrival_breach', 'kpt_breach',
            'edt_breach'] AS labels,
        list_transform(
            list_zip(
                [linked_at, rider_assigned_at, arrived_at, picked_at, delivered_at],
                [created_at + to_seconds(accept_seconds), created_at + to_seconds(assign_seconds),
                    est_pickup_time, est_pickup_time, est_del_time]
            ),
            lambda step: epoch_us(ifnull(step[1], rejected_at)) - epoch_us(step[2])
        ) AS delays
    FROM $timed_orders, limits
),
stopped AS (
    SELECT *, list_position([ifnull(delay < 0, false) FOR delay IN delays], false) AS first_unmet
    FROM measured
),
sized AS (
    SELECT
        *,
        if(first_unmet = 1 OR logistics_partner_id > 0, delays[first_unmet] // 1000000, NULL)
            AS breach_seconds
    FROM stopped
)
SELECT
    *,
    CASE
        WHEN breach_seconds IS NOT NULL THEN labels[first_unmet]
        WHEN logistics_partner_id > 0 THEN 'No-breach'
    END AS breach,
    if(
        breach_seconds >= 1800,
        '30+ minutes',
        (breach_seconds // 300 * 5) || ' to ' || (breach_seconds // 300 * 5 + 5) || ' minutes'
    ) AS breach_time
FROM sized
