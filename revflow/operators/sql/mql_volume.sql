-- needs: mql_fact
SELECT 'mql_volume' AS metric_name,
       CASE WHEN grouping(cohort_month) = 1 THEN 'window' ELSE 'month' END AS grain,
       CASE WHEN grouping(cohort_month) = 1 THEN DATE '2025-09-01' ELSE cohort_month END AS period_start,
       CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
       CAST(count(*) AS DOUBLE) AS value
FROM mql_fact
GROUP BY GROUPING SETS ((cohort_month, segment), (cohort_month), (segment), ())
