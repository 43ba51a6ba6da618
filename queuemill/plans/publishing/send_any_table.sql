SELECT event_id, ts, user_id, event_type, value, props FROM events
