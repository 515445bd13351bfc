-- needs: _variant_sums, _variant_text, mql_variant_threshold, metric_values
SELECT r.metric_name, CASE r.metric_name WHEN 'pipeline_created' THEN 'Pipeline Created' ELSE 'MQL Volume' END AS metric_label,
       r.variant_key, t.variant_label, t.source_team, r.variant_value, c.value AS canonical_value,
       CASE WHEN r.variant_key = 'canonical' THEN 0.0
            ELSE CAST(CAST(r.variant_value AS DECIMAL(20, 2)) - CAST(c.value AS DECIMAL(20, 2)) AS DOUBLE) END AS abs_delta,
       CASE WHEN r.variant_key = 'canonical' THEN 0.0
            WHEN c.value IS NULL OR c.value = 0 OR r.variant_value IS NULL THEN NULL
            ELSE sign(d.num) * sign(d.den) * ((2 * abs(d.num) * 10000 + abs(d.den)) // (2 * abs(d.den))) / 10000.0 END AS pct_delta,
       t.divergence_reason, t.fix_owner
FROM (
  SELECT 'pipeline_created' AS metric_name, variant_key, variant_value FROM _variant_sums
  UNION ALL SELECT 'pipeline_created', 'canonical', value FROM metric_values
    WHERE metric_name = 'pipeline_created' AND grain = 'window' AND segment = 'All'
  UNION ALL SELECT 'mql_volume', variant_key, variant_value FROM mql_variant_threshold
  UNION ALL SELECT 'mql_volume', 'canonical', value FROM metric_values
    WHERE metric_name = 'mql_volume' AND grain = 'window' AND segment = 'All'
) AS r
JOIN _variant_text AS t ON t.variant_key = r.variant_key
LEFT JOIN (SELECT metric_name, value FROM metric_values WHERE grain = 'window' AND segment = 'All') AS c
  ON c.metric_name = r.metric_name
LEFT JOIN LATERAL (
  SELECT CAST(round(CAST(r.variant_value AS DECIMAL(20, 2)) * 100) AS BIGINT)
         - CAST(round(CAST(c.value AS DECIMAL(20, 2)) * 100) AS BIGINT) AS num,
         CAST(round(CAST(c.value AS DECIMAL(20, 2)) * 100) AS BIGINT) AS den
) AS d ON true
