-- needs: _deduped_opps
SELECT opp_id, account_id, owner_id, opp_name, opp_stage_num, opp_amount, currency, opp_type,
       created_date, close_date, is_won, is_closed, is_test
FROM _deduped_opps
