SELECT CAST(event_at_utc AS DATE) AS event_day, lower(trim(campaign)) AS campaign,
       count(DISTINCT event_id) AS touches, count(DISTINCT hs_contact_id) AS contacts
FROM marketing_events WHERE event_at_utc IS NOT NULL
GROUP BY 1, 2
