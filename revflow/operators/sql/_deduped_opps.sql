SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, opp_name, created_date ORDER BY opp_id) AS rn
  FROM crm_opportunities
) WHERE rn = 1
