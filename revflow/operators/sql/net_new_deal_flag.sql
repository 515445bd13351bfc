-- needs: _enriched_opps
SELECT opp_id, is_net_new_pipeline FROM _enriched_opps
