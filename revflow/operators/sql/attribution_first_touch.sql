-- needs: attribution_touches
SELECT opp_id, event_id, campaign,
       CAST(CASE WHEN touch_rank = 1 THEN opp_amount ELSE 0 END AS DECIMAL(18, 2)) AS credit
FROM attribution_touches
