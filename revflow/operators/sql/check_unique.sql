-- needs: clean_accounts, clean_users, _staged_opps, _deduped_contacts, clean_crosswalk, flag_late_arriving_history, lead_fact, opportunity_fact
SELECT 'clean_accounts' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS n_rows FROM clean_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_users' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows FROM clean_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'flag_opportunities' AS table_name, 'opp_id' AS column_name, CAST(opp_id AS VARCHAR) AS value, count(*) AS n_rows FROM _staged_opps WHERE opp_id IS NOT NULL GROUP BY opp_id HAVING count(*) > 1
UNION ALL
SELECT 'dedupe_contacts' AS table_name, 'hs_contact_id' AS column_name, CAST(hs_contact_id AS VARCHAR) AS value, count(*) AS n_rows FROM _deduped_contacts WHERE hs_contact_id IS NOT NULL GROUP BY hs_contact_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_crosswalk' AS table_name, 'hs_contact_id' AS column_name, CAST(hs_contact_id AS VARCHAR) AS value, count(*) AS n_rows FROM clean_crosswalk WHERE hs_contact_id IS NOT NULL GROUP BY hs_contact_id HAVING count(*) > 1
UNION ALL
SELECT 'flag_late_arriving_history' AS table_name, 'history_id' AS column_name, CAST(history_id AS VARCHAR) AS value, count(*) AS n_rows FROM flag_late_arriving_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1
UNION ALL
SELECT 'crm_activities' AS table_name, 'activity_id' AS column_name, CAST(activity_id AS VARCHAR) AS value, count(*) AS n_rows FROM crm_activities WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1
UNION ALL
SELECT 'marketing_events' AS table_name, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value, count(*) AS n_rows FROM marketing_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'lead_score_history' AS table_name, 'score_event_id' AS column_name, CAST(score_event_id AS VARCHAR) AS value, count(*) AS n_rows FROM lead_score_history WHERE score_event_id IS NOT NULL GROUP BY score_event_id HAVING count(*) > 1
UNION ALL
SELECT 'segment_map' AS table_name, 'segment_raw' AS column_name, CAST(segment_raw AS VARCHAR) AS value, count(*) AS n_rows FROM segment_map WHERE segment_raw IS NOT NULL GROUP BY segment_raw HAVING count(*) > 1
UNION ALL
SELECT 'lead_fact' AS table_name, 'lead_id' AS column_name, CAST(lead_id AS VARCHAR) AS value, count(*) AS n_rows FROM lead_fact WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'opp_id' AS column_name, CAST(opp_id AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE opp_id IS NOT NULL GROUP BY opp_id HAVING count(*) > 1
