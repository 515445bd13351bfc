-- needs: opportunity_fact
SELECT 'pipeline_created' AS metric_name,
       CASE WHEN grouping(created_month) = 1 THEN 'window' ELSE 'month' END AS grain,
       CASE WHEN grouping(created_month) = 1 THEN DATE '2025-09-01' ELSE created_month END AS period_start,
       CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
       CAST(round(sum(opp_amount), 2) AS DOUBLE) AS value
FROM opportunity_fact
WHERE is_net_new_pipeline AND created_month BETWEEN DATE '2025-09-01' AND DATE '2026-03-31'
GROUP BY GROUPING SETS ((created_month, segment), (created_month), (segment), ())
