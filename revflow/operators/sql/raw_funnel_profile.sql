SELECT contacts, mqls_50, mqls_40,
       CASE WHEN mqls_50 > 0 THEN sign(mqls_40 - mqls_50) * ((2 * abs(mqls_40 - mqls_50) * 10000 + mqls_50) // (2 * mqls_50)) / 10000.0 END AS mql_uplift,
       funnel_opps, renewal_opps, closed_opps, won_opps,
       CASE WHEN closed_opps > 0 THEN ((2 * won_opps * 10000 + closed_opps) // (2 * closed_opps)) / 10000.0 END AS raw_win_rate
FROM (SELECT count(*) AS contacts, count(*) FILTER (WHERE hs_lead_score >= 50) AS mqls_50,
             count(*) FILTER (WHERE hs_lead_score >= 40) AS mqls_40 FROM mkt_contacts) AS c,
     (SELECT count(*) FILTER (WHERE opp_type = 'New Business') AS funnel_opps,
             count(*) FILTER (WHERE NOT coalesce(opp_type = 'New Business', false)) AS renewal_opps,
             count(*) FILTER (WHERE is_closed) AS closed_opps,
             count(*) FILTER (WHERE is_won) AS won_opps FROM crm_opportunities) AS o
