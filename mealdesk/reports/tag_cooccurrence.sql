WITH
    labels AS (
        SELECT
            tab_id, label, min(added_on) AS added_on, count(*) OVER (PARTITION BY label) AS orders
        FROM $tag_entries
        WHERE tab_id IS NOT NULL AND label IS NOT NULL
        GROUP BY tab_id, label
    )
SELECT
    a.label AS label_a,
    b.label AS label_b,
    count(*) AS order_count,
    count(*) FILTER (a.added_on < b.added_on) AS a_first,
    order_count / a.orders AS confidence,
    confidence / (b.orders / (SELECT count(DISTINCT tab_id) FROM labels)) AS lift
FROM labels a JOIN labels b ON a.tab_id = b.tab_id AND a.label <> b.label
GROUP BY a.label, b.label, a.orders, b.orders
