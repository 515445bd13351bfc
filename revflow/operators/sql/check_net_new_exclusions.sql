-- needs: opportunity_fact
SELECT opp_id, opp_type, is_partner_sourced, opp_amount, currency, opp_stage_num FROM opportunity_fact
WHERE is_net_new_pipeline AND coalesce(is_renewal_or_expansion OR is_partner_sourced OR opp_amount <= 0
      OR currency <> 'USD' OR opp_stage_num < 1, false)
