SELECT 'segment_map' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE segment_raw IS NULL OR CAST(segment_raw AS VARCHAR) = '') AS null_key_rows, CAST(NULL AS TIMESTAMP) AS last_synced_at FROM segment_map
UNION ALL
SELECT 'crm_users' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE user_id IS NULL OR CAST(user_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM crm_users
UNION ALL
SELECT 'crm_accounts' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE account_id IS NULL OR CAST(account_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM crm_accounts
UNION ALL
SELECT 'mkt_contacts' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE hs_contact_id IS NULL OR CAST(hs_contact_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM mkt_contacts
UNION ALL
SELECT 'id_crosswalk' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE hs_contact_id IS NULL OR CAST(hs_contact_id AS VARCHAR) = '') AS null_key_rows, CAST(NULL AS TIMESTAMP) AS last_synced_at FROM id_crosswalk
UNION ALL
SELECT 'lead_score_history' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE score_event_id IS NULL OR CAST(score_event_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM lead_score_history
UNION ALL
SELECT 'lifecycle_history' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE hs_contact_id IS NULL OR CAST(hs_contact_id AS VARCHAR) = '') AS null_key_rows, CAST(NULL AS TIMESTAMP) AS last_synced_at FROM lifecycle_history
UNION ALL
SELECT 'crm_opportunities' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE opp_id IS NULL OR CAST(opp_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM crm_opportunities
UNION ALL
SELECT 'opp_stage_history' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE history_id IS NULL OR CAST(history_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM opp_stage_history
UNION ALL
SELECT 'crm_activities' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE activity_id IS NULL OR CAST(activity_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM crm_activities
UNION ALL
SELECT 'marketing_events' AS source_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE event_id IS NULL OR CAST(event_id AS VARCHAR) = '') AS null_key_rows, max(_synced_at) AS last_synced_at FROM marketing_events
