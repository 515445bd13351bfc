-- needs: _staged_opps, clean_accounts, clean_users
SELECT o.*, a.segment, u.role AS owner_role, coalesce(u.is_active, false) AS owner_is_active,
       CAST(date_trunc('month', o.created_date) AS DATE) AS created_month,
       CAST(date_trunc('month', o.close_date) AS DATE) AS close_month,
       coalesce(o.opp_type = 'New Business' AND NOT o.is_partner_sourced
                AND coalesce(o.opp_amount, 0) > 0 AND o.currency = 'USD' AND NOT o.is_test
                AND o.opp_stage_num >= 1, false) AS is_net_new_pipeline
FROM _staged_opps AS o
LEFT JOIN clean_accounts AS a ON a.account_id = o.account_id
LEFT JOIN clean_users AS u ON u.user_id = o.owner_id
