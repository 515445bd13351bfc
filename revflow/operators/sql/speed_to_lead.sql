-- needs: unify_leads, lead_milestones, first_touch
SELECT l.lead_id, l.segment, m.mql_at, t.first_activity_at_utc,
       date_diff('minute', m.mql_at, t.first_activity_at_utc) AS response_minutes,
       CASE WHEN t.first_activity_at_utc IS NULL THEN NULL
            WHEN date_diff('minute', m.mql_at, t.first_activity_at_utc)
                 <= CASE l.segment WHEN 'SMB' THEN 5 WHEN 'Mid-Market' THEN 15 WHEN 'Enterprise' THEN 60 END
            THEN true ELSE false END AS met_sla
FROM unify_leads AS l
LEFT JOIN lead_milestones AS m ON m.hs_contact_id = l.hs_contact_id
LEFT JOIN first_touch AS t ON t.lead_id = l.sf_lead_id
