WITH
    old AS $build_chat_facts,
    new AS (
        WITH chat_history AS (SELECT * EXCLUDE (update_id) FROM $upsert_chat_updates)
        SELECT * FROM $build_chat_facts
    )
SELECT
    dt,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'after') AS rows_after,
    count(*) FILTER (kind = 'added') AS rows_added,
    count(*) FILTER (kind = 'removed') AS rows_removed
FROM (
    SELECT dt, 'before' AS kind FROM old
    UNION ALL SELECT dt, 'after' FROM new
    UNION ALL SELECT dt, 'added' FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL SELECT dt, 'removed' FROM (FROM old EXCEPT ALL FROM new)
)
GROUP BY dt
