-- needs: _lead_fact_wide
SELECT lead_source, stage, stage_order, leads_reaching, prior_stage_count,
       CASE WHEN prior_stage_count > 0
            THEN ((2 * leads_reaching * 10000 + prior_stage_count) // (2 * prior_stage_count)) / 10000.0 END AS conversion_rate
FROM (
  SELECT lead_source, s.stage, s.stage_order,
         CAST(CASE s.stage_order WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4 ELSE n5 END AS BIGINT) AS leads_reaching,
         CAST(CASE s.stage_order WHEN 1 THEN NULL WHEN 2 THEN n1 WHEN 3 THEN n2 WHEN 4 THEN n3 ELSE n4 END AS BIGINT) AS prior_stage_count
  FROM (
    SELECT CASE WHEN grouping(lead_source) = 1 THEN 'All' ELSE lead_source END AS lead_source,
           count(*) FILTER (WHERE is_mql) AS n1, count(*) FILTER (WHERE reached_sal) AS n2,
           count(*) FILTER (WHERE reached_sql) AS n3, count(*) FILTER (WHERE reached_opp) AS n4,
           count(*) FILTER (WHERE is_won) AS n5
    FROM _lead_fact_wide GROUP BY GROUPING SETS ((lead_source), ())
  ) AS g
  CROSS JOIN (VALUES ('MQL', 1), ('SAL', 2), ('SQL', 3), ('Opportunity', 4), ('Closed Won', 5)) AS s(stage, stage_order)
)
