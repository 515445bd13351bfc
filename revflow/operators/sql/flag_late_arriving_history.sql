SELECT history_id, opp_id, from_stage_num, to_stage_num, changed_at, changed_by,
       _synced_at AS synced_at, changed_at > _synced_at AS is_late_arriving
FROM opp_stage_history
