SELECT a.account_id, a.account_name, nullif(trim(a.segment_raw), '') AS segment_raw,
       coalesce(m.segment_canonical,
                CASE WHEN a.employee_count < 200 THEN 'SMB'
                     WHEN a.employee_count < 2000 THEN 'Mid-Market'
                     ELSE 'Enterprise' END) AS segment,
       a.industry, a.country, a.employee_count, a.created_date,
       coalesce(a.is_test, false) AS is_test
FROM crm_accounts AS a
LEFT JOIN segment_map AS m ON m.segment_raw = nullif(trim(a.segment_raw), '')
