SELECT * FROM $bot_escalations WHERE created_at IS NOT NULL
