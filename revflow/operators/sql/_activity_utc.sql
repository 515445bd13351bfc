SELECT a.activity_id, a.lead_id, a.owner_id, a.activity_type, u.timezone, a.activity_at,
       CASE WHEN u.timezone IS NOT NULL AND u.timezone <> '' AND a.activity_at IS NOT NULL
            THEN timezone('UTC', timezone(u.timezone, a.activity_at)) END AS activity_at_utc
FROM crm_activities AS a LEFT JOIN crm_users AS u ON u.user_id = a.owner_id
