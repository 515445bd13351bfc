-- needs: stage_spells
SELECT opp_id, history_id, stage_num, stage_name, stage_entered_at, stage_exited_at, days_in_stage FROM stage_spells
