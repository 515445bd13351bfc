-- needs: opportunity_fact
SELECT * EXCLUDE (rn) FROM (
  SELECT source_hs_contact_id, opp_id, is_won, is_closed, close_date,
         row_number() OVER (PARTITION BY source_hs_contact_id
                            ORDER BY CASE WHEN is_won THEN 0 WHEN NOT is_closed THEN 1 ELSE 2 END, opp_id) AS rn
  FROM opportunity_fact WHERE source_hs_contact_id IS NOT NULL
) WHERE rn = 1
