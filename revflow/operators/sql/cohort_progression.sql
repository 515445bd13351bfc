-- needs: _lead_fact_wide
SELECT started AS cohort_month, segment, n::INT AS months_since, count(*) AS cohort_size,
       count(*) FILTER (WHERE to_sal <= n) AS reached_sal, count(*) FILTER (WHERE to_sql <= n) AS reached_sql,
       count(*) FILTER (WHERE to_deal <= n) AS reached_opportunity, count(*) FILTER (WHERE to_win <= n) AS reached_won,
       ((20000 * count(*) FILTER (WHERE to_deal <= n) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS pct_reached_opportunity,
       ((20000 * count(*) FILTER (WHERE to_win <= n) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS pct_reached_won
FROM (
  SELECT date_trunc('month', mql_at)::DATE AS started, unnest([segment, 'All']) AS segment,
         date_diff('month', mql_at, sal_at) AS to_sal, date_diff('month', mql_at, sql_at) AS to_sql,
         date_diff('month', mql_at, opp_at) AS to_deal,
         CASE WHEN is_won THEN date_diff('month', mql_at, close_date::TIMESTAMP) END AS to_win
  FROM _lead_fact_wide WHERE is_mql
) AS member, range(0, 7) AS after(n)
WHERE started + to_months(n::INT) <= DATE '2026-04-01'
GROUP BY started, segment, n
