SELECT * FROM $build_chat_facts WHERE dt < '20240330'
UNION ALL (
    WITH
        run AS (SELECT '20240330' AS first_day, '20240331' AS last_day),
        chat_history AS (SELECT * EXCLUDE (update_id) FROM $upsert_chat_updates)
    SELECT * FROM $facts_of_run
)
