-- needs: funnel_conversion
SELECT CASE stage WHEN 'SAL' THEN 'mql_to_sal_rate' WHEN 'SQL' THEN 'sal_to_sql_rate'
                  ELSE 'sql_to_opp_rate' END AS metric_name,
       'window' AS grain, DATE '2025-09-01' AS period_start, segment, CAST(conversion_rate AS DOUBLE) AS value
FROM funnel_conversion WHERE stage IN ('SAL', 'SQL', 'Opportunity')
