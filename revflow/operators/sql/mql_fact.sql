-- needs: _lead_fact_wide
SELECT lead_id AS mql_event_id, lead_id, segment, lead_source, mql_at,
       CAST(date_trunc('month', mql_at) AS DATE) AS cohort_month
FROM _lead_fact_wide WHERE is_mql
