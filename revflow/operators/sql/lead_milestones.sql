-- needs: lifecycle_events
SELECT hs_contact_id,
       bool_or(lifecycle_stage = 'MQL') AS is_mql,
       min(entered_at) FILTER (WHERE lifecycle_stage = 'MQL') AS mql_at,
       bool_or(lifecycle_stage = 'SAL') AS reached_sal,
       min(entered_at) FILTER (WHERE lifecycle_stage = 'SAL') AS sal_at,
       bool_or(lifecycle_stage = 'SQL') AS reached_sql,
       min(entered_at) FILTER (WHERE lifecycle_stage = 'SQL') AS sql_at,
       bool_or(lifecycle_stage = 'Opportunity') AS reached_opp,
       min(entered_at) FILTER (WHERE lifecycle_stage = 'Opportunity') AS opp_at
FROM lifecycle_events
GROUP BY hs_contact_id
