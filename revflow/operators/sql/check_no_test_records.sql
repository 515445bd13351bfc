-- needs: opportunity_fact, _staged_opps, lead_fact, _deduped_contacts
SELECT 'opportunity_fact' AS model, opp_id AS id FROM opportunity_fact
WHERE opp_id IN (SELECT opp_id FROM _staged_opps WHERE is_test)
UNION ALL
SELECT 'lead_fact', lead_id FROM lead_fact
WHERE lead_id IN (SELECT hs_contact_id FROM _deduped_contacts WHERE is_internal)
