-- needs: opportunity_fact
SELECT opp_id, segment, opp_amount, event_id, campaign, event_at_utc,
       CAST(row_number() OVER (PARTITION BY opp_id ORDER BY event_at_utc, event_id) AS INTEGER) AS touch_rank,
       CAST(count(*) OVER (PARTITION BY opp_id) AS INTEGER) AS touch_count
FROM (
  SELECT o.opp_id, o.segment, o.opp_amount, e.event_id, e.campaign, e.event_at_utc
  FROM opportunity_fact AS o
  JOIN (SELECT DISTINCT event_id, hs_contact_id, campaign, event_at_utc FROM marketing_events
        WHERE event_at_utc IS NOT NULL) AS e
    ON e.hs_contact_id = o.source_hs_contact_id AND e.event_at_utc < CAST(o.created_date AS TIMESTAMP)
  WHERE o.is_net_new_pipeline AND o.source_hs_contact_id IS NOT NULL
)
