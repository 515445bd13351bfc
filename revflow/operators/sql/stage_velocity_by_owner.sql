-- needs: stage_spells, _enriched_opps
SELECT o.owner_id, any_value(u.full_name) AS full_name, s.stage_num, s.stage_name, count(*) AS spell_count,
       CAST(round(CAST(quantile_cont(days_in_stage, 0.5) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS median_days_in_stage,
       ((20 * sum(days_in_stage) + count(*)) // (2 * count(*))) / 10.0 AS avg_days_in_stage,
       CAST(round(CAST(quantile_cont(days_in_stage, 0.9) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS p90_days_in_stage
FROM stage_spells AS s
JOIN _enriched_opps AS o ON o.opp_id = s.opp_id AND NOT o.is_test AND o.opp_amount IS NOT NULL
LEFT JOIN crm_users AS u ON u.user_id = o.owner_id
GROUP BY o.owner_id, s.stage_num, s.stage_name
