-- needs: attribution_fact
SELECT attribution_model, CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
       campaign, CAST(sum(attributed_amount) AS DECIMAL(18, 2)) AS attributed_pipeline,
       count(DISTINCT opp_id) AS opps
FROM attribution_fact
GROUP BY GROUPING SETS ((attribution_model, segment, campaign), (attribution_model, campaign))
