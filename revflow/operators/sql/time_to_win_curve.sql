-- needs: opportunity_fact
WITH deal AS (
  SELECT segment, coalesce(is_won, false) AS won, coalesce(is_won, false) OR coalesce(is_closed, false) AS ended,
         greatest(0, date_diff('day', created_date, CASE WHEN coalesce(is_won, false) OR coalesce(is_closed, false) THEN close_date ELSE DATE '2026-04-01' END)) AS age,
         close_date
  FROM opportunity_fact
), kept AS (
  SELECT segment, false AS is_all, won, ended, age FROM deal WHERE NOT ended OR close_date IS NOT NULL
  UNION ALL SELECT 'All', true, won, ended, age FROM deal WHERE NOT ended OR close_date IS NOT NULL
), step AS (
  SELECT segment, is_all, age AS day, count(*) FILTER (WHERE won) AS won, count(*) FILTER (WHERE ended AND NOT won) AS lost
  FROM kept WHERE ended GROUP BY ALL
), risk AS (
  SELECT s.*, (SELECT count(*) FROM kept AS k WHERE k.is_all = s.is_all AND k.segment IS NOT DISTINCT FROM s.segment AND k.age >= s.day) AS at_risk
  FROM step AS s
), staying AS (
  SELECT *, product(1 - (won + lost) / at_risk) OVER (PARTITION BY is_all, segment ORDER BY day) AS open FROM risk
), before AS (
  SELECT *, coalesce(lag(open) OVER (PARTITION BY is_all, segment ORDER BY day), 1) AS was FROM staying
)
SELECT segment, CAST(day AS INT) AS day, at_risk, won, lost, round(open, 6) AS share_open,
       round(sum(won / at_risk * was) OVER (PARTITION BY is_all, segment ORDER BY day), 6) AS share_won,
       round(sum(lost / at_risk * was) OVER (PARTITION BY is_all, segment ORDER BY day), 6) AS share_lost
FROM before
