-- needs: _staged_opps
SELECT h.history_id, h.opp_id, h.to_stage_num AS stage_num,
       CASE h.to_stage_num WHEN 1 THEN 'Discovery' WHEN 2 THEN 'Demo' WHEN 3 THEN 'Proposal'
                           WHEN 4 THEN 'Negotiation' END AS stage_name,
       h.changed_at AS stage_entered_at,
       coalesce(h.next_at, CAST(o.close_date AS TIMESTAMP), TIMESTAMP '2026-04-01 00:00:00') AS stage_exited_at,
       CAST(greatest(0, date_diff('day', h.changed_at,
            coalesce(h.next_at, CAST(o.close_date AS TIMESTAMP), TIMESTAMP '2026-04-01 00:00:00'))) AS BIGINT) AS days_in_stage
FROM (
  SELECT history_id, opp_id, to_stage_num, changed_at,
         lead(changed_at) OVER (PARTITION BY opp_id ORDER BY changed_at, history_id) AS next_at
  FROM opp_stage_history
  WHERE opp_id IS NOT NULL AND changed_at IS NOT NULL
) AS h
JOIN _staged_opps AS o ON o.opp_id = h.opp_id
WHERE h.to_stage_num BETWEEN 1 AND 4
