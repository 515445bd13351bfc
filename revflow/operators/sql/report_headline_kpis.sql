-- needs: metric_values
SELECT max(value) FILTER (WHERE metric_name = 'pipeline_created') AS pipeline_created,
       max(value) FILTER (WHERE metric_name = 'mql_volume') AS mql_volume,
       max(value) FILTER (WHERE metric_name = 'win_rate') AS win_rate,
       max(value) FILTER (WHERE metric_name = 'sla_compliance') AS sla_compliance
FROM metric_values WHERE grain = 'window' AND segment = 'All'
