-- needs: _enriched_opps
WITH deal AS (
  SELECT segment, opp_amount AS amount, created_date AS created, coalesce(is_won, false) AS won,
         CASE WHEN is_won OR is_closed THEN greatest(close_date, created_date) END AS closed
  FROM _enriched_opps WHERE is_net_new_pipeline AND (NOT (coalesce(is_won, false) OR coalesce(is_closed, false)) OR close_date IS NOT NULL)
), labelled AS (
  SELECT false AS is_all, * FROM deal UNION ALL SELECT true, 'All', amount, created, won, closed FROM deal
), month AS (
  SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
), cell AS (
  SELECT m.month_start, CAST(m.month_start + INTERVAL 1 MONTH AS DATE) AS after, s.is_all, s.segment
  FROM month AS m, (SELECT DISTINCT is_all, segment FROM labelled) AS s
)
SELECT c.month_start, c.segment,
       CAST(coalesce(sum(amount) FILTER (WHERE created < c.month_start AND (closed IS NULL OR closed >= c.month_start)), 0) AS DECIMAL(28, 2)) AS opening_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE created >= c.month_start AND created < after), 0) AS DECIMAL(28, 2)) AS created_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE won AND closed >= c.month_start AND closed < after), 0) AS DECIMAL(28, 2)) AS won_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT won AND closed >= c.month_start AND closed < after), 0) AS DECIMAL(28, 2)) AS lost_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE created < after AND (closed IS NULL OR closed >= after)), 0) AS DECIMAL(28, 2)) AS closing_amount
FROM cell AS c JOIN labelled AS l ON l.is_all = c.is_all AND l.segment IS NOT DISTINCT FROM c.segment
GROUP BY c.month_start, c.is_all, c.segment
