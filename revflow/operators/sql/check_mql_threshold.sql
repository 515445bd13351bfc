-- needs: mql_fact, lead_fact
SELECT m.lead_id, l.hs_lead_score, m.mql_at FROM mql_fact AS m JOIN lead_fact AS l ON l.lead_id = m.lead_id
WHERE l.hs_lead_score < 50
