-- needs: _lead_fact_wide, opportunity_fact
SELECT c.cohort_month, c.segment, c.n::INT AS months_since, count(*) AS cohort_size,
       sum(c.won)::DECIMAL(28, 2) AS won_amount,
       (((sum(c.won) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100.0)::DECIMAL(28, 2) AS amount_per_lead
FROM (
  SELECT date_trunc('month', l.mql_at)::DATE AS cohort_month, unnest([l.segment, 'All']) AS segment, a.n,
         coalesce((SELECT sum(o.opp_amount) FROM opportunity_fact AS o
                   WHERE o.source_hs_contact_id = l.hs_contact_id AND o.is_won AND o.currency = 'USD'
                     AND date_diff('month', l.mql_at, o.close_date::TIMESTAMP) <= a.n), 0) AS won
  FROM _lead_fact_wide AS l, range(0, 7) AS a(n) WHERE l.is_mql
) AS c
WHERE c.cohort_month + to_months(c.n::INT) <= DATE '2026-04-01'
GROUP BY c.cohort_month, c.segment, c.n
