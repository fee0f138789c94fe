-- The chats that get a suggested tag, with their true tag.
SELECT user_id, session_id, assigned_at, tab_id, dt, tags FROM $tagged_chats WHERE dt >= '20240301'
