-- needs: funnel_conversion
SELECT stage, stage_order, leads_reaching, prior_stage_count, conversion_rate
FROM funnel_conversion WHERE segment = 'All' ORDER BY stage_order
