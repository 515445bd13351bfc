-- needs: _lead_fact_wide
SELECT 'sla_compliance' AS metric_name, 'window' AS grain, DATE '2025-09-01' AS period_start,
       CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
       CASE WHEN count(*) > 0 THEN ((2 * (count(*) FILTER (WHERE met_sla)) * 10000 + (count(*))) // (2 * (count(*)))) / 10000.0 END AS value
FROM _lead_fact_wide WHERE met_sla IS NOT NULL
GROUP BY GROUPING SETS ((segment), ())
