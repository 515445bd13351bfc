-- needs: _enriched_opps, stage_spells
SELECT month_end, segment, stage_num, count(*) AS deals, sum(opp_amount)::DECIMAL(28, 2) AS amount
FROM (
  SELECT m.month_end, unnest([o.segment, 'All']) AS segment, s.stage_num, o.opp_amount
  FROM (SELECT last_day(DATE '2025-09-01' + to_months(n::INT)) AS month_end FROM range(0, 7) AS r(n)) AS m
  JOIN stage_spells AS s ON s.stage_entered_at < m.month_end + 1 AND s.stage_exited_at >= m.month_end + 1
  JOIN _enriched_opps AS o ON o.opp_id = s.opp_id
  WHERE o.is_net_new_pipeline AND NOT coalesce(o.is_closed AND o.close_date <= m.month_end, false)
) AS standing
GROUP BY month_end, segment, stage_num
