-- needs: _enriched_opps
SELECT opp_id, account_id, segment, owner_id, owner_role, owner_is_active, created_month,
       close_month, is_net_new_pipeline
FROM _enriched_opps
