WITH
    order_history AS (SELECT DISTINCT * FROM order_history),
    kitchens AS (
        SELECT
            lower(trim(city_name, ' ')) AS city,
            res_id,
            first(res_name ORDER BY created_at DESC NULLS LAST, res_name DESC)
                FILTER (res_name IS NOT NULL) AS res_name,
            count(*) AS order_count,
            count(*) FILTER (breach IN ('acceptance_breach', 'kpt_breach')) AS at_fault,
            at_fault / order_count AS fault_rate
        FROM $judged_orders
        WHERE res_id IS NOT NULL AND city_name IS NOT NULL
        GROUP BY city, res_id
        HAVING order_count >= 10
    )
SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY fault_rate DESC, order_count DESC, res_id))
        ::INTEGER AS place,
    * EXCLUDE (city)
FROM kitchens
QUALIFY place <= 5
