SELECT 'crm_activities' AS source_table, activity_id AS row_id, lead_id AS contact_ref, activity_type AS kind,
       activity_at AS at, _synced_at AS synced_at FROM crm_activities
UNION ALL SELECT 'marketing_events', event_id, hs_contact_id, event_type, event_at_utc, _synced_at FROM marketing_events
UNION ALL SELECT 'lead_score_history', score_event_id, hs_contact_id, 'score', changed_at, _synced_at FROM lead_score_history
UNION ALL SELECT 'lifecycle_history', NULL, hs_contact_id, lifecycle_stage, entered_at, NULL FROM lifecycle_history
