-- needs: _lead_fact_wide
SELECT l.owner_id, u.full_name, l.leads,
       CAST(round(CAST(l.med AS DECIMAL(38, 10)), 1) AS DOUBLE) AS median_response_minutes,
       ((2 * l.ok * 10000 + l.leads) // (2 * l.leads)) / 10000.0 AS sla_compliance
FROM (
  SELECT first_activity_owner_id AS owner_id, count(*) AS leads, quantile_cont(response_minutes, 0.5) AS med,
         count(*) FILTER (WHERE met_sla) AS ok
  FROM _lead_fact_wide WHERE met_sla IS NOT NULL GROUP BY 1
) AS l LEFT JOIN crm_users AS u ON u.user_id = l.owner_id
