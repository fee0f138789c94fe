WITH
    -- Adding 0.0 turns a negative zero into a plain one before the values are compared as text.
    orders AS (
        SELECT * REPLACE (
            user_paid_amount + 0.0 AS user_paid_amount, pickup_eta + 0.0 AS pickup_eta,
            kpt + 0.0 AS kpt, edt + 0.0 AS edt, ddt + 0.0 AS ddt
        )
        FROM order_history
    ),
    cells AS (
        SELECT 'chat_history' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM chat_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dt))))
        UNION ALL
        SELECT 'order_history', * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dt))))
        UNION ALL
        SELECT 'bot_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bot_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dt))))
    )
SELECT
    source,
    dt,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
