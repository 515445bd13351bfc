SELECT u.user_id, u.full_name, u.email, u.role, coalesce(m.segment_canonical, 'SMB') AS segment,
       u.timezone, coalesce(u.is_active, false) AS is_active
FROM crm_users AS u
LEFT JOIN segment_map AS m ON m.segment_raw = nullif(trim(u.segment_raw), '')
