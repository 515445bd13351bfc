-- needs: mql_volume, net_new_amount_created, win_rate, avg_sales_cycle_days, sla_compliance, speed_to_lead_median_min, step_conversion_rates
SELECT * FROM mql_volume
UNION ALL SELECT * FROM net_new_amount_created
UNION ALL SELECT * FROM win_rate
UNION ALL SELECT * FROM avg_sales_cycle_days
UNION ALL SELECT * FROM sla_compliance
UNION ALL SELECT * FROM speed_to_lead_median_min
UNION ALL SELECT * FROM step_conversion_rates
