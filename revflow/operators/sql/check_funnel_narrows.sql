-- needs: funnel_conversion
SELECT segment, stage, leads_reaching, prior_stage_count FROM funnel_conversion
WHERE prior_stage_count IS NOT NULL AND leads_reaching > prior_stage_count
