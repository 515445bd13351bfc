-- needs: _activity_utc, clean_crosswalk
SELECT hs_contact_id, row_number() OVER (PARTITION BY hs_contact_id ORDER BY "at", kind NULLS FIRST, source_id NULLS FIRST) AS seq,
       "at", kind, source_id
FROM (
  SELECT DISTINCT hs_contact_id, event_at_utc AS "at", event_type AS kind, event_id AS source_id
  FROM marketing_events WHERE event_at_utc IS NOT NULL
  UNION ALL
  SELECT DISTINCT hs_contact_id, changed_at, 'score', score_event_id FROM lead_score_history WHERE changed_at IS NOT NULL
  UNION ALL
  SELECT DISTINCT hs_contact_id, entered_at, lifecycle_stage, CAST(NULL AS VARCHAR) FROM lifecycle_history WHERE entered_at IS NOT NULL
  UNION ALL
  SELECT x.hs_contact_id, a.activity_at_utc, a.activity_type, a.activity_id
  FROM _activity_utc AS a JOIN clean_crosswalk AS x ON x.sf_lead_id = a.lead_id
  WHERE a.activity_at_utc IS NOT NULL
)
