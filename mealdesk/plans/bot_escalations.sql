SELECT user_id, tab_id, created_at, previous_at AS help_at
FROM $sequenced_bot_events
WHERE escalates
