-- needs: lead_fact, opportunity_fact
SELECT 'lead_fact' AS table_name, 'lifecycle_stage' AS column_name, CAST(lifecycle_stage AS VARCHAR) AS value, count(*) AS n_rows FROM lead_fact WHERE lifecycle_stage IS NOT NULL AND lifecycle_stage NOT IN ('New', 'MQL', 'SAL', 'SQL', 'Opportunity', 'Closed Won', 'Closed Lost') GROUP BY lifecycle_stage
UNION ALL
SELECT 'lead_fact' AS table_name, 'segment' AS column_name, CAST(segment AS VARCHAR) AS value, count(*) AS n_rows FROM lead_fact WHERE segment IS NOT NULL AND segment NOT IN ('SMB', 'Mid-Market', 'Enterprise') GROUP BY segment
UNION ALL
SELECT 'lead_fact' AS table_name, 'lead_source' AS column_name, CAST(lead_source AS VARCHAR) AS value, count(*) AS n_rows FROM lead_fact WHERE lead_source IS NOT NULL AND lead_source NOT IN ('Inbound', 'Outbound', 'Partner', 'Event', 'Referral', 'Content', 'Paid') GROUP BY lead_source
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'segment' AS column_name, CAST(segment AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE segment IS NOT NULL AND segment NOT IN ('SMB', 'Mid-Market', 'Enterprise') GROUP BY segment
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'CAD') GROUP BY currency
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'opp_type' AS column_name, CAST(opp_type AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE opp_type IS NOT NULL AND opp_type NOT IN ('New Business', 'Renewal', 'Expansion') GROUP BY opp_type
UNION ALL
SELECT 'opportunity_fact' AS table_name, 'opp_stage_num' AS column_name, CAST(opp_stage_num AS VARCHAR) AS value, count(*) AS n_rows FROM opportunity_fact WHERE opp_stage_num IS NOT NULL AND opp_stage_num NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY opp_stage_num
