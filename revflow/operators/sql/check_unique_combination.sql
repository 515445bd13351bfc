-- needs: opportunity_stage_fact, attribution_fact, funnel_conversion, cohort_progression, metric_values
SELECT 'lifecycle_history' AS table_name, coalesce(CAST(hs_contact_id AS VARCHAR), '') || '|' || coalesce(CAST(lifecycle_stage AS VARCHAR), '') AS key_text, count(*) AS n_rows FROM lifecycle_history GROUP BY hs_contact_id, lifecycle_stage HAVING count(*) > 1
UNION ALL
SELECT 'opportunity_stage_fact' AS table_name, coalesce(CAST(opp_id AS VARCHAR), '') || '|' || coalesce(CAST(stage_num AS VARCHAR), '') AS key_text, count(*) AS n_rows FROM opportunity_stage_fact GROUP BY opp_id, stage_num HAVING count(*) > 1
UNION ALL
SELECT 'attribution_fact' AS table_name, coalesce(CAST(opp_id AS VARCHAR), '') || '|' || coalesce(CAST(attribution_model AS VARCHAR), '') || '|' || coalesce(CAST(campaign AS VARCHAR), '') AS key_text, count(*) AS n_rows FROM attribution_fact GROUP BY opp_id, attribution_model, campaign HAVING count(*) > 1
UNION ALL
SELECT 'funnel_conversion' AS table_name, coalesce(CAST(segment AS VARCHAR), '') || '|' || coalesce(CAST(stage AS VARCHAR), '') AS key_text, count(*) AS n_rows FROM funnel_conversion GROUP BY segment, stage HAVING count(*) > 1
UNION ALL
SELECT 'cohort_progression' AS table_name, coalesce(CAST(cohort_month AS VARCHAR), '') || '|' || coalesce(CAST(segment AS VARCHAR), '') || '|' || coalesce(CAST(months_since AS VARCHAR), '') AS key_text, count(*) AS n_rows FROM cohort_progression GROUP BY cohort_month, segment, months_since HAVING count(*) > 1
UNION ALL
SELECT 'metric_values' AS table_name, coalesce(CAST(metric_name AS VARCHAR), '') || '|' || coalesce(CAST(grain AS VARCHAR), '') || '|' || coalesce(CAST(period_start AS VARCHAR), '') || '|' || coalesce(CAST(segment AS VARCHAR), '') AS key_text, count(*) AS n_rows FROM metric_values GROUP BY metric_name, grain, period_start, segment HAVING count(*) > 1
