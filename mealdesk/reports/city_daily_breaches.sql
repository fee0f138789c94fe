WITH order_history AS (SELECT DISTINCT * FROM order_history WHERE created_at IS NOT NULL)
SELECT
    city,
    day,
    count(*) AS order_count,
    count(*) FILTER (breach = 'acceptance_breach') AS acceptance_breach,
    count(*) FILTER (breach = 'fe_assignment_breach') AS fe_assignment_breach,
    count(*) FILTER (breach = 'fe_arrival_breach') AS fe_arrival_breach,
    count(*) FILTER (breach = 'kpt_breach') AS kpt_breach,
    count(*) FILTER (breach = 'edt_breach') AS edt_breach,
    count(breach_seconds) / count(*) AS breach_rate,
    sum(count(breach_seconds)) OVER last_week / sum(count(*)) OVER last_week AS breach_rate_7d
FROM (SELECT *, lower(trim(city_name, ' ')) AS city, created_at::DATE AS day FROM $judged_orders)
GROUP BY city, day
WINDOW last_week AS (PARTITION BY city ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
