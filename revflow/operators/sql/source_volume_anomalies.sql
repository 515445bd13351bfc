SELECT source_name, day, row_count,
       CASE WHEN count(*) OVER w = 14 THEN avg(row_count) OVER w END AS expected_rows,
       coalesce(count(*) OVER w = 14 AND (14 * row_count - sum(row_count) OVER w) ** 2
                > 9 * (14 * sum(row_count * row_count) OVER w - (sum(row_count) OVER w) ** 2), false) AS is_anomaly
FROM (
  SELECT s.source_name, c.day::DATE AS day, count(r.day) AS row_count
  FROM (VALUES ('mkt_contacts'), ('lead_score_history'), ('lifecycle_history'), ('crm_opportunities'),
               ('opp_stage_history'), ('crm_activities'), ('marketing_events')) AS s(source_name)
  CROSS JOIN range(TIMESTAMP '2025-09-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY) AS c(day)
  LEFT JOIN (
    SELECT 'mkt_contacts' AS source_name, created_at::DATE AS day FROM mkt_contacts
    UNION ALL SELECT 'lead_score_history', changed_at::DATE FROM lead_score_history
    UNION ALL SELECT 'lifecycle_history', entered_at::DATE FROM lifecycle_history
    UNION ALL SELECT 'crm_opportunities', created_date FROM crm_opportunities
    UNION ALL SELECT 'opp_stage_history', changed_at::DATE FROM opp_stage_history
    UNION ALL SELECT 'crm_activities', activity_at::DATE FROM crm_activities
    UNION ALL SELECT 'marketing_events', event_at_utc::DATE FROM marketing_events
  ) AS r ON r.source_name = s.source_name AND r.day = c.day::DATE
  GROUP BY s.source_name, c.day
) AS daily
WINDOW w AS (PARTITION BY source_name ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
