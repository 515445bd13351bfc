-- needs: _enriched_opps, stage_spells
SELECT segment, stage_num, closed_deals, won_deals,
       CASE WHEN closed_deals > 0 THEN ((20000 * won_deals + closed_deals) // (2 * closed_deals)) / 10000.0 END::DOUBLE AS win_share,
       open_deals, open_amount::DECIMAL(28, 2) AS open_amount,
       CASE WHEN closed_deals > 0
            THEN ((open_amount * 200)::HUGEINT * won_deals + closed_deals) // (2 * closed_deals) / 100.0 END::DECIMAL(28, 2) AS expected_amount
FROM (
  SELECT o.segment, g.stage_num::INT AS stage_num,
         count(*) FILTER (WHERE o.is_closed AND v.opp_id IS NOT NULL) AS closed_deals,
         count(*) FILTER (WHERE o.is_closed AND v.opp_id IS NOT NULL AND o.is_won) AS won_deals,
         count(*) FILTER (WHERE NOT o.is_closed AND o.opp_stage_num = g.stage_num) AS open_deals,
         coalesce(sum(o.opp_amount) FILTER (WHERE NOT o.is_closed AND o.opp_stage_num = g.stage_num), 0) AS open_amount
  FROM _enriched_opps AS o CROSS JOIN range(1, 5) AS g(stage_num)
  LEFT JOIN (SELECT DISTINCT opp_id, stage_num FROM stage_spells) AS v ON v.opp_id = o.opp_id AND v.stage_num = g.stage_num
  WHERE o.is_net_new_pipeline
  GROUP BY o.segment, g.stage_num
) AS t WHERE closed_deals + open_deals > 0
