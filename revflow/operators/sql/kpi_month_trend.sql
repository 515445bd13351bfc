-- needs: metric_values
SELECT g.period_start, g.segment,
       CAST(coalesce(q.value, 0) AS DOUBLE) AS mqls,
       round(CAST(coalesce(p.value, 0) AS DOUBLE), 2) AS pipeline
FROM (
  SELECT CAST(m AS DATE) AS period_start, s.segment
  FROM range(DATE '2025-09-01', DATE '2026-03-02', INTERVAL 1 MONTH) AS r(m)
  CROSS JOIN (VALUES ('SMB'), ('Mid-Market'), ('Enterprise'), ('All')) AS s(segment)
) AS g
LEFT JOIN metric_values AS q ON q.metric_name = 'mql_volume' AND q.grain = 'month'
  AND q.period_start = g.period_start AND q.segment = g.segment
LEFT JOIN metric_values AS p ON p.metric_name = 'pipeline_created' AND p.grain = 'month'
  AND p.period_start = g.period_start AND p.segment = g.segment
