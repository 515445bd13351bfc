-- needs: clean_accounts, clean_users
SELECT 'account' AS dim, account_id AS member_id, account_name AS name, segment, is_test AS is_flagged FROM clean_accounts
UNION ALL
SELECT 'user', user_id, full_name, segment, NOT is_active FROM clean_users
