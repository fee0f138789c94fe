WITH
    order_history AS (SELECT DISTINCT * FROM order_history),
    phases AS (
        SELECT
            logistics_partner_id,
            unnest(['accept', 'assign', 'approach', 'wait', 'ride']) AS phase,
            unnest([created_at, linked_at, rider_assigned_at, arrived_at, picked_at]) AS began,
            unnest([linked_at, rider_assigned_at, arrived_at, picked_at, delivered_at]) AS ended
        FROM $timed_orders
    ),
    counted AS (
        SELECT
            logistics_partner_id,
            phase,
            count(*) AS started,
            count(*) FILTER (ended IS NULL) AS unfinished,
            count(*) FILTER (ended < began) AS reversed,
            count(*) FILTER (ended >= began) AS finished,
            list_sort(list(date_sub('second', began, ended)) FILTER (ended >= began)) AS durations
        FROM phases
        WHERE began IS NOT NULL
        GROUP BY ALL
    )
SELECT
    * EXCLUDE (durations),
    list_avg(durations) AS mean_seconds,
    durations[(50 * finished + 99) // 100] AS p50_seconds,
    durations[(90 * finished + 99) // 100] AS p90_seconds
FROM counted
