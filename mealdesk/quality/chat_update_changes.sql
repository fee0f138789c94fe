WITH cells AS (
    FROM (
        SELECT COLUMNS(*)::VARCHAR, NULL::VARCHAR AS update_id FROM chat_history
        UNION ALL
        SELECT COLUMNS(*)::VARCHAR FROM $upsert_chat_updates WHERE update_id IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (user_id, session_id, assigned_at, update_id)))
    )
)
SELECT
    column_name,
    count(*) AS replaced_rows,
    count(new.cell) FILTER (old.cell IS NULL) AS filled,
    count(*) FILTER (old.cell <> new.cell) AS altered,
    count(old.cell) FILTER (new.cell IS NULL) AS erased
FROM cells old JOIN cells new USING (user_id, session_id, assigned_at, column_name)
WHERE old.update_id IS NULL AND new.update_id IS NOT NULL
GROUP BY column_name
