-- needs: funnel_conversion, cohort_progression, opportunity_stage_fact, lead_fact
SELECT 'funnel_conversion' AS table_name, 'conversion_rate' AS column_name, CAST(conversion_rate AS DOUBLE) AS value, count(*) AS n_rows FROM funnel_conversion WHERE conversion_rate IS NOT NULL AND (conversion_rate < 0 OR conversion_rate > 1) GROUP BY conversion_rate
UNION ALL
SELECT 'cohort_progression' AS table_name, 'pct_reached_opportunity' AS column_name, CAST(pct_reached_opportunity AS DOUBLE) AS value, count(*) AS n_rows FROM cohort_progression WHERE pct_reached_opportunity IS NOT NULL AND (pct_reached_opportunity < 0 OR pct_reached_opportunity > 1) GROUP BY pct_reached_opportunity
UNION ALL
SELECT 'cohort_progression' AS table_name, 'pct_reached_won' AS column_name, CAST(pct_reached_won AS DOUBLE) AS value, count(*) AS n_rows FROM cohort_progression WHERE pct_reached_won IS NOT NULL AND (pct_reached_won < 0 OR pct_reached_won > 1) GROUP BY pct_reached_won
UNION ALL
SELECT 'opportunity_stage_fact' AS table_name, 'days_in_stage' AS column_name, CAST(days_in_stage AS DOUBLE) AS value, count(*) AS n_rows FROM opportunity_stage_fact WHERE days_in_stage IS NOT NULL AND (days_in_stage < 0) GROUP BY days_in_stage
UNION ALL
SELECT 'lead_fact' AS table_name, 'hs_lead_score' AS column_name, CAST(hs_lead_score AS DOUBLE) AS value, count(*) AS n_rows FROM lead_fact WHERE hs_lead_score IS NOT NULL AND (hs_lead_score < 0 OR hs_lead_score > 100) GROUP BY hs_lead_score
