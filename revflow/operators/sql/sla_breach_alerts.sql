-- needs: _lead_fact_wide
SELECT * FROM (
  SELECT lead_id, segment, mql_at,
         CASE WHEN met_sla = false THEN 'late'
              WHEN first_activity_at_utc IS NULL
                   AND mql_at + to_minutes(CASE segment WHEN 'SMB' THEN 5 WHEN 'Mid-Market' THEN 15 WHEN 'Enterprise' THEN 60 END)
                       < TIMESTAMP '2026-04-01 00:00:00' THEN 'untouched' END AS breach,
         CAST(CASE segment WHEN 'SMB' THEN 5 WHEN 'Mid-Market' THEN 15 WHEN 'Enterprise' THEN 60 END AS INTEGER) AS limit_minutes,
         response_minutes
  FROM _lead_fact_wide WHERE is_mql
) WHERE breach IS NOT NULL
