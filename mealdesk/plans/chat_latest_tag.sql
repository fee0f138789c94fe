SELECT user_id, session_id, assigned_at, tab_id, dt, resolved_at, tags FROM $tagged_chats
