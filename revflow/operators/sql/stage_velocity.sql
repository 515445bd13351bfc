-- needs: opportunity_stage_fact
SELECT CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment, stage_num, stage_name,
       count(*) AS spell_count,
       CAST(round(CAST(quantile_cont(days_in_stage, 0.5) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS median_days_in_stage,
       ((2 * sum(days_in_stage) * 10 + count(*)) // (2 * count(*))) / 10.0 AS avg_days_in_stage,
       CAST(round(CAST(quantile_cont(days_in_stage, 0.9) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS p90_days_in_stage
FROM opportunity_stage_fact
GROUP BY GROUPING SETS ((stage_num, stage_name, segment), (stage_num, stage_name))
