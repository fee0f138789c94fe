WITH facts AS $build_chat_facts
SELECT * FROM $daily_checks ORDER BY dt
