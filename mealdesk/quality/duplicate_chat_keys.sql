WITH
    chat_versions AS (
        SELECT *, count(*) AS copies FROM chat_history
        WHERE NOT (agent_id = 1 OR status = 2)
        GROUP BY ALL
    ),
    chat_keys AS (
        SELECT
            dt,
            user_id,
            session_id,
            assigned_at,
            sum(copies)::BIGINT AS source_rows,
            count(*) AS versions,
            sum((
                SELECT greatest(count(*), 1) FROM order_history o
                WHERE o.tab_id = c.tab_id AND o.dt BETWEEN '20231102' AND '20240331'
            ))::BIGINT AS fact_rows
        FROM chat_versions c
        GROUP BY dt, user_id, session_id, assigned_at
    )
SELECT
    *, fact_rows - if(user_id IS NULL OR session_id IS NULL OR assigned_at IS NULL, 0, 1) AS surplus
FROM chat_keys
WHERE surplus > 0
