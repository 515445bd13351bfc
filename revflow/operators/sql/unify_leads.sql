-- needs: _contacts, clean_crosswalk
SELECT c.hs_contact_id AS lead_id, c.hs_contact_id, x.sf_lead_id,
       x.sf_lead_id IS NOT NULL AS is_crosswalk_matched, c.segment, c.lead_source,
       c.hs_lead_score, c.created_at, c.is_internal
FROM _contacts AS c LEFT JOIN clean_crosswalk AS x ON x.hs_contact_id = c.hs_contact_id
