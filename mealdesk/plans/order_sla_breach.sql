SELECT tab_id, dt, breach, breach_seconds, breach_time FROM $judged_orders
