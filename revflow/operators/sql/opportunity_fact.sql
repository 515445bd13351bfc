-- needs: _enriched_opps
SELECT opp_id, account_id, segment, owner_id, owner_role, opp_stage_num, opp_amount, currency,
       opp_type, lead_source, is_partner_sourced, is_renewal_or_expansion, is_net_new_pipeline,
       has_zero_or_null_amount, is_non_usd, created_date, created_month, close_date, close_month,
       is_won, is_closed,
       CAST(CASE WHEN is_won THEN date_diff('day', created_date, close_date) END AS INTEGER) AS sales_cycle_days,
       source_hs_contact_id
FROM _enriched_opps
WHERE NOT is_test AND opp_amount IS NOT NULL
