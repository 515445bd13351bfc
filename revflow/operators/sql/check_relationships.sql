-- needs: opportunity_fact, clean_accounts, clean_users, opportunity_stage_fact, clean_crosswalk
SELECT 'opportunity_fact' AS child_table, 'account_id' AS child_column, CAST(account_id AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL) GROUP BY account_id
UNION ALL
SELECT 'opportunity_fact' AS child_table, 'owner_id' AS child_column, CAST(owner_id AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM clean_users WHERE user_id IS NOT NULL) GROUP BY owner_id
UNION ALL
SELECT 'opportunity_stage_fact' AS child_table, 'opp_id' AS child_column, CAST(opp_id AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_stage_fact WHERE opp_id IS NOT NULL AND opp_id NOT IN (SELECT opp_id FROM opportunity_fact WHERE opp_id IS NOT NULL) GROUP BY opp_id
UNION ALL
SELECT 'clean_crosswalk' AS child_table, 'hs_contact_id' AS child_column, CAST(hs_contact_id AS VARCHAR) AS value, count(*) AS n_rows FROM clean_crosswalk WHERE hs_contact_id IS NOT NULL AND hs_contact_id NOT IN (SELECT hs_contact_id FROM mkt_contacts WHERE hs_contact_id IS NOT NULL) GROUP BY hs_contact_id
