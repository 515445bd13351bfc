SELECT hs_contact_id, min(changed_at) AS mql_at
FROM lead_score_history
WHERE new_score >= 50 AND changed_at IS NOT NULL
GROUP BY hs_contact_id
