-- needs: _deduped_contacts
SELECT 'hubspot_40' AS variant_key,
       CAST(count(*) FILTER (WHERE NOT is_internal AND hs_lead_score >= 40) AS DOUBLE) AS variant_value
FROM _deduped_contacts
