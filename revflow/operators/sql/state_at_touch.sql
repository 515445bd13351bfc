-- needs: lifecycle_events
WITH touch AS (
  SELECT event_id, any_value(hs_contact_id) AS hs_contact_id, any_value(event_at_utc) AS event_at_utc FROM marketing_events GROUP BY event_id
), score AS (
  SELECT t.event_id, arg_max(s.new_score, (s.changed_at, s.score_event_id)) AS lead_score
  FROM touch AS t JOIN lead_score_history AS s ON s.hs_contact_id = t.hs_contact_id AND s.changed_at <= t.event_at_utc GROUP BY t.event_id
), stage AS (
  SELECT t.event_id, arg_max(l.lifecycle_stage, (l.entered_at, l.stage_order)) AS lifecycle_stage
  FROM touch AS t JOIN lifecycle_events AS l ON l.hs_contact_id = t.hs_contact_id AND l.entered_at <= t.event_at_utc GROUP BY t.event_id
)
SELECT event_id, hs_contact_id, event_at_utc, lead_score, lifecycle_stage
FROM touch LEFT JOIN score USING (event_id) LEFT JOIN stage USING (event_id)
