-- needs: _staged_opps
SELECT opp_id, owner_id, lead_source, source_hs_contact_id, source_sf_lead_id, is_partner_sourced,
       is_won, is_closed, is_test, is_renewal_or_expansion, is_orphaned, has_null_amount,
       has_zero_or_null_amount, is_non_usd, synced_at
FROM _staged_opps
