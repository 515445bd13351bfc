-- needs: _deduped_contacts
SELECT hs_contact_id, email, account_name_freetext, lifecycle_stage_hs, hs_lead_score, created_at, is_internal
FROM _deduped_contacts
