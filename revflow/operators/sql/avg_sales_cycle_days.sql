-- needs: opportunity_fact
SELECT 'avg_sales_cycle_days' AS metric_name, 'window' AS grain, DATE '2025-09-01' AS period_start,
       CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
       CAST(round(CAST(quantile_cont(sales_cycle_days, 0.5) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS value
FROM opportunity_fact
WHERE is_won AND sales_cycle_days IS NOT NULL
GROUP BY GROUPING SETS ((segment), ())
