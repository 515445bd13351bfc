-- needs: _lead_fact_wide, mql_fact, opportunity_fact, opportunity_stage_fact
SELECT * FROM (
SELECT 'lead_fact' AS table_name, 'lead_id' AS column_name, count(*) FILTER (WHERE lead_id IS NULL) AS null_rows FROM _lead_fact_wide
UNION ALL
SELECT 'lead_fact' AS table_name, 'hs_contact_id' AS column_name, count(*) FILTER (WHERE hs_contact_id IS NULL) AS null_rows FROM _lead_fact_wide
UNION ALL
SELECT 'lead_fact' AS table_name, 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS null_rows FROM _lead_fact_wide
UNION ALL
SELECT 'lead_fact' AS table_name, 'lead_source' AS column_name, count(*) FILTER (WHERE lead_source IS NULL) AS null_rows FROM _lead_fact_wide
UNION ALL
SELECT 'lead_fact' AS table_name, 'lifecycle_stage' AS column_name, count(*) FILTER (WHERE lifecycle_stage IS NULL) AS null_rows FROM _lead_fact_wide
UNION ALL
SELECT 'lead_fact' AS table_name, 'is_mql' AS column_name, count(*) FILTER (WHERE is_mql IS NULL) AS null_rows FROM _lead_fact_wide
UNION ALL
SELECT 'mql_fact' AS table_name, 'mql_at' AS column_name, count(*) FILTER (WHERE mql_at IS NULL) AS null_rows FROM mql_fact
UNION ALL
SELECT 'mql_fact' AS table_name, 'cohort_month' AS column_name, count(*) FILTER (WHERE cohort_month IS NULL) AS null_rows FROM mql_fact
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'opp_id' AS column_name, count(*) FILTER (WHERE opp_id IS NULL) AS null_rows FROM opportunity_fact
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM opportunity_fact
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS null_rows FROM opportunity_fact
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'owner_id' AS column_name, count(*) FILTER (WHERE owner_id IS NULL) AS null_rows FROM opportunity_fact
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'opp_amount' AS column_name, count(*) FILTER (WHERE opp_amount IS NULL) AS null_rows FROM opportunity_fact
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'created_date' AS column_name, count(*) FILTER (WHERE created_date IS NULL) AS null_rows FROM opportunity_fact
UNION ALL
SELECT 'opportunity_stage_fact' AS table_name, 'opp_id' AS column_name, count(*) FILTER (WHERE opp_id IS NULL) AS null_rows FROM opportunity_stage_fact
UNION ALL
SELECT 'opportunity_stage_fact' AS table_name, 'stage_num' AS column_name, count(*) FILTER (WHERE stage_num IS NULL) AS null_rows FROM opportunity_stage_fact
UNION ALL
SELECT 'opportunity_stage_fact' AS table_name, 'stage_entered_at' AS column_name, count(*) FILTER (WHERE stage_entered_at IS NULL) AS null_rows FROM opportunity_stage_fact
UNION ALL
SELECT 'opportunity_stage_fact' AS table_name, 'stage_exited_at' AS column_name, count(*) FILTER (WHERE stage_exited_at IS NULL) AS null_rows FROM opportunity_stage_fact
) WHERE null_rows > 0
