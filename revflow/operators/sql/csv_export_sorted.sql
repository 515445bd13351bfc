SELECT opp_id, nullif(account_id, '') AS account_id, nullif(owner_id, '') AS owner_id, nullif(opp_name, '') AS opp_name,
       opp_amount, nullif(currency, '') AS currency, created_date, close_date, is_won, _synced_at
FROM crm_opportunities
