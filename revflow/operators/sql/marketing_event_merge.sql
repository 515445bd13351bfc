SELECT DISTINCT event_id, hs_contact_id, event_type, event_at_utc, campaign, _synced_at FROM marketing_events
