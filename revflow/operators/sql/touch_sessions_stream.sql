WITH touch AS (
  SELECT event_id, any_value(hs_contact_id) AS hs_contact_id, any_value(event_at_utc) AS touched
  FROM marketing_events WHERE event_at_utc IS NOT NULL GROUP BY event_id
), begun AS (
  SELECT *, touched - lag(touched) OVER (PARTITION BY hs_contact_id ORDER BY touched, event_id) <= INTERVAL 168 HOURS AS goes_on FROM touch
), numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY hs_contact_id ORDER BY touched, event_id) AS session FROM begun
)
SELECT hs_contact_id, min(touched) AS session_start, max(touched) AS session_end, count(*) AS touches FROM numbered GROUP BY hs_contact_id, session
