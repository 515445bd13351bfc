-- needs: attribution_fact, opportunity_fact
SELECT c.opp_id, c.attribution_model, c.credited, o.opp_amount
FROM (SELECT opp_id, attribution_model, CAST(sum(attributed_amount) AS DECIMAL(18, 2)) AS credited
      FROM attribution_fact GROUP BY 1, 2) AS c
LEFT JOIN opportunity_fact AS o ON o.opp_id = c.opp_id
WHERE o.opp_amount IS NULL OR abs(c.credited - o.opp_amount) > 0.05
