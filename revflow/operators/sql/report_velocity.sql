-- needs: stage_velocity
SELECT stage_num, stage_name, segment, spell_count, median_days_in_stage, avg_days_in_stage, p90_days_in_stage
FROM stage_velocity WHERE segment IS NULL OR segment <> 'All'
ORDER BY stage_num, segment NULLS LAST
