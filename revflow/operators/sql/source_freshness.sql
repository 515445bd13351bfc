SELECT source_name, last_synced_at, TIMESTAMP '2026-04-01 12:00:00' AS as_of,
       date_diff('hour', last_synced_at, TIMESTAMP '2026-04-01 12:00:00') AS age_hours,
       12 AS sla_warn_hours, 24 AS sla_error_hours,
       CASE WHEN last_synced_at IS NULL OR date_diff('hour', last_synced_at, TIMESTAMP '2026-04-01 12:00:00') > 24 THEN 'Stale'
            WHEN date_diff('hour', last_synced_at, TIMESTAMP '2026-04-01 12:00:00') > 12 THEN 'Warn'
            ELSE 'Fresh' END AS freshness_status
FROM (
SELECT 'crm_opportunities' AS source_name, max(_synced_at) AS last_synced_at FROM crm_opportunities
UNION ALL SELECT 'opp_stage_history' AS source_name, max(_synced_at) AS last_synced_at FROM opp_stage_history
UNION ALL SELECT 'crm_accounts' AS source_name, max(_synced_at) AS last_synced_at FROM crm_accounts
UNION ALL SELECT 'crm_users' AS source_name, max(_synced_at) AS last_synced_at FROM crm_users
UNION ALL SELECT 'crm_activities' AS source_name, max(_synced_at) AS last_synced_at FROM crm_activities
UNION ALL SELECT 'mkt_contacts' AS source_name, max(_synced_at) AS last_synced_at FROM mkt_contacts
UNION ALL SELECT 'marketing_events' AS source_name, max(_synced_at) AS last_synced_at FROM marketing_events
UNION ALL SELECT 'lead_score_history' AS source_name, max(_synced_at) AS last_synced_at FROM lead_score_history
)
