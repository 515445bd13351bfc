-- needs: _lead_fact_wide
SELECT lead_id, sf_lead_id, is_crosswalk_matched, segment, lead_source, hs_lead_score, created_at,
       is_mql, mql_at, reached_sal, reached_sql, reached_opp, opp_id, is_won, is_closed,
       first_activity_at_utc, response_minutes, met_sla, lifecycle_stage
FROM _lead_fact_wide
