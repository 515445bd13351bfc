-- needs: attribution_touches
SELECT opp_id, event_id, campaign, CAST(opp_amount AS DOUBLE) / touch_count AS credit
FROM attribution_touches
