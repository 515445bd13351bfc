-- needs: attribution_by_campaign, attribution_fact
SELECT * FROM (
  SELECT campaign, false AS is_total, attributed_pipeline, opps FROM attribution_by_campaign
  WHERE attribution_model = 'linear' AND segment = 'All'
  UNION ALL
  SELECT NULL, true, CAST(sum(attributed_amount) AS DECIMAL(18, 2)), count(DISTINCT opp_id)
  FROM attribution_fact WHERE attribution_model = 'linear'
) ORDER BY is_total, attributed_pipeline DESC NULLS LAST, campaign NULLS LAST
