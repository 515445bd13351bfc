-- needs: stage_spells, opportunity_fact
SELECT s.history_id, s.opp_id, f.segment, f.opp_type, s.stage_num, s.stage_name,
       s.stage_entered_at, s.stage_exited_at, s.days_in_stage
FROM stage_spells AS s JOIN opportunity_fact AS f ON f.opp_id = s.opp_id
