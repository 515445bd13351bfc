-- needs: attribution_touches
SELECT opp_id, event_id, campaign,
       opp_amount::DOUBLE * CASE WHEN touch_count = 1 THEN 1.0 WHEN touch_count = 2 THEN 0.5
                                 WHEN touch_rank IN (1, touch_count) THEN 0.4
                                 ELSE 0.2 / (touch_count - 2) END AS credit
FROM attribution_touches
