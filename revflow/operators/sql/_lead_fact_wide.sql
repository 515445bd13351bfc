-- needs: unify_leads, lead_milestones, first_touch, _lead_deal
SELECT l.lead_id, l.hs_contact_id, l.sf_lead_id, l.is_crosswalk_matched, l.segment, l.lead_source,
       l.hs_lead_score, l.created_at,
       coalesce(m.is_mql, false) AS is_mql, m.mql_at,
       coalesce(m.reached_sal, false) AS reached_sal, m.sal_at,
       coalesce(m.reached_sql, false) AS reached_sql, m.sql_at,
       coalesce(m.reached_opp, false) AS reached_opp, m.opp_at,
       d.opp_id, coalesce(d.is_won, false) AS is_won, coalesce(d.is_closed, false) AS is_closed,
       d.close_date, t.first_activity_at_utc, t.first_activity_owner_id,
       date_diff('minute', m.mql_at, t.first_activity_at_utc) AS response_minutes,
       CASE WHEN t.first_activity_at_utc IS NULL THEN NULL
            WHEN date_diff('minute', m.mql_at, t.first_activity_at_utc)
                 <= CASE l.segment WHEN 'SMB' THEN 5 WHEN 'Mid-Market' THEN 15 WHEN 'Enterprise' THEN 60 END
            THEN true ELSE false END AS met_sla,
       CASE WHEN coalesce(d.is_won, false) THEN 'Closed Won'
            WHEN coalesce(d.is_closed, false) THEN 'Closed Lost'
            WHEN m.opp_at IS NOT NULL THEN 'Opportunity'
            WHEN m.sql_at IS NOT NULL THEN 'SQL'
            WHEN m.sal_at IS NOT NULL THEN 'SAL'
            WHEN coalesce(m.is_mql, false) THEN 'MQL'
            ELSE 'New' END AS lifecycle_stage
FROM unify_leads AS l
LEFT JOIN lead_milestones AS m ON m.hs_contact_id = l.hs_contact_id
LEFT JOIN _lead_deal AS d ON d.source_hs_contact_id = l.hs_contact_id
LEFT JOIN first_touch AS t ON t.lead_id = l.sf_lead_id
WHERE NOT l.is_internal
