-- needs: attribution_touches
SELECT opp_id, segment, m.attribution_model, campaign,
       CASE m.attribution_model
         WHEN 'first_touch' THEN first_credit
         WHEN 'last_touch' THEN last_credit
         ELSE CAST(((2 * cents * k + touch_count) // (2 * touch_count)) AS DECIMAL(20, 0)) / 100
       END::DECIMAL(18, 2) AS attributed_amount
FROM (
  SELECT opp_id, segment, campaign, touch_count, CAST(opp_amount * 100 AS BIGINT) AS cents,
         count(*) AS k,
         sum(CASE WHEN touch_rank = 1 THEN opp_amount ELSE 0 END) AS first_credit,
         sum(CASE WHEN touch_rank = touch_count THEN opp_amount ELSE 0 END) AS last_credit
  FROM attribution_touches GROUP BY opp_id, segment, campaign, touch_count, opp_amount
) AS g
CROSS JOIN (VALUES ('first_touch'), ('last_touch'), ('linear')) AS m(attribution_model)
