-- needs: _lead_fact_wide
SELECT t.threshold::INT AS threshold, count(l.lead_id) AS mqls,
       count(*) FILTER (WHERE l.reached_sql) AS reached_sql, count(*) FILTER (WHERE l.reached_opp) AS reached_opp,
       count(*) FILTER (WHERE l.is_won) AS won,
       CASE WHEN count(l.lead_id) > 0
            THEN ((20000 * count(*) FILTER (WHERE l.is_won) + count(l.lead_id)) // (2 * count(l.lead_id))) / 10000.0 END::DOUBLE AS won_share
FROM range(5, 101, 5) AS t(threshold)
LEFT JOIN _lead_fact_wide AS l
  ON t.threshold <= (SELECT max(new_score) FROM lead_score_history AS h WHERE h.hs_contact_id = l.hs_contact_id)
GROUP BY t.threshold
