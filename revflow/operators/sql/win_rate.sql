-- needs: opportunity_fact
SELECT 'win_rate' AS metric_name, 'window' AS grain, DATE '2025-09-01' AS period_start,
       CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
       CASE WHEN count(*) > 0 THEN ((2 * (count(*) FILTER (WHERE is_won)) * 10000 + (count(*))) // (2 * (count(*)))) / 10000.0 END AS value
FROM opportunity_fact
WHERE is_closed AND opp_amount >= 1000 AND date_diff('day', created_date, close_date) >= 7
GROUP BY GROUPING SETS ((segment), ())
