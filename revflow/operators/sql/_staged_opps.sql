-- needs: _deduped_opps
SELECT opp_id, account_id, nullif(owner_id, '') AS owner_id, opp_name, opp_stage, opp_stage_num,
       opp_amount, currency, opp_type, nullif(lead_source, '') AS lead_source,
       coalesce(is_partner_sourced, false) AS is_partner_sourced, created_date, close_date,
       coalesce(is_won, false) AS is_won, coalesce(is_closed, false) AS is_closed,
       coalesce(is_test, false) AS is_test,
       nullif(source_hs_contact_id, '') AS source_hs_contact_id,
       nullif(source_sf_lead_id, '') AS source_sf_lead_id,
       opp_type <> 'New Business' AS is_renewal_or_expansion,
       nullif(owner_id, '') IS NULL AS is_orphaned,
       opp_amount IS NULL AS has_null_amount,
       (opp_amount IS NULL OR opp_amount = 0) AS has_zero_or_null_amount,
       currency <> 'USD' AS is_non_usd,
       _synced_at AS synced_at
FROM _deduped_opps
