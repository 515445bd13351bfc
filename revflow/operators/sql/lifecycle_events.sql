-- needs: first_threshold_crossing
SELECT hs_contact_id, lifecycle_stage, entered_at,
       CAST(CASE lifecycle_stage WHEN 'New' THEN 1 WHEN 'SAL' THEN 3 WHEN 'SQL' THEN 4
                                 WHEN 'Opportunity' THEN 5 END AS INTEGER) AS stage_order
FROM lifecycle_history
WHERE lifecycle_stage IN ('New', 'SAL', 'SQL', 'Opportunity')
UNION ALL
SELECT hs_contact_id, 'MQL', mql_at, 2 FROM first_threshold_crossing
