-- needs: _lead_fact_wide, _activity_utc
SELECT lead_id, segment, alert_at, first_at AS answered_at FROM (
  SELECT l.lead_id, l.segment,
         date_trunc('minute', l.mql_at)
           + to_minutes(1 + CASE l.segment WHEN 'SMB' THEN 5 WHEN 'Mid-Market' THEN 15 WHEN 'Enterprise' THEN 60 END) AS alert_at,
         a.first_at
  FROM _lead_fact_wide AS l
  LEFT JOIN (SELECT lead_id, min(activity_at_utc) AS first_at FROM _activity_utc GROUP BY lead_id) AS a ON a.lead_id = l.sf_lead_id
  WHERE l.is_mql
) WHERE alert_at <= TIMESTAMP '2026-04-01 00:00:00' AND (first_at IS NULL OR first_at >= alert_at)
