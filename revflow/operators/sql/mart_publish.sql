-- needs: opportunity_fact
SELECT opp_id, account_id, segment, opp_amount, currency, opp_type, is_net_new_pipeline, created_date,
       close_date, is_won, is_closed
FROM opportunity_fact
