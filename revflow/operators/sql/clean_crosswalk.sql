SELECT hs_contact_id, nullif(sf_lead_id, '') AS sf_lead_id, match_confidence,
       nullif(sf_lead_id, '') IS NULL AS is_unmatched
FROM id_crosswalk
