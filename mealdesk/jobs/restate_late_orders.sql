WITH
    new_orders AS (
        SELECT DISTINCT * EXCLUDE (update_id, received_at) FROM order_updates
        WHERE tab_id IS NOT NULL QUALIFY update_id = max(update_id) OVER (PARTITION BY tab_id)
    ),
    new_tags AS (
        SELECT DISTINCT tab_id, tag_list FROM tag_updates
        WHERE tab_id IS NOT NULL QUALIFY update_id = max(update_id) OVER (PARTITION BY tab_id)
    ),
    order_history AS (
        FROM order_history ANTI JOIN new_orders USING (tab_id) UNION ALL BY NAME FROM new_orders
    ),
    order_tags AS (
        FROM order_tags ANTI JOIN new_tags USING (tab_id) UNION ALL BY NAME FROM new_tags
    )
SELECT * FROM $build_chat_facts
