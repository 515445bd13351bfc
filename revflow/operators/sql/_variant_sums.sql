-- needs: _staged_opps, _enriched_opps, clean_crosswalk
SELECT 'sales' AS variant_key,
       (SELECT CAST(round(sum(opp_amount), 2) AS DOUBLE) FROM crm_opportunities
        WHERE NOT coalesce(is_test, false) AND created_date BETWEEN DATE '2025-09-01' AND DATE '2026-03-31') AS variant_value
UNION ALL
SELECT 'marketing',
       (SELECT CAST(round(sum(o.opp_amount), 2) AS DOUBLE) FROM _staged_opps AS o
        JOIN mkt_contacts AS c ON c.hs_contact_id = o.source_hs_contact_id
        WHERE NOT o.is_test AND o.created_date BETWEEN DATE '2025-09-01' AND DATE '2026-03-31'
          AND o.lead_source IN ('Inbound', 'Event', 'Content', 'Paid') AND c.hs_lead_score >= 40)
UNION ALL
SELECT 'finance',
       (SELECT CAST(round(sum(opp_amount), 2) AS DOUBLE) FROM _staged_opps
        WHERE NOT is_test AND is_closed AND close_date BETWEEN DATE '2025-09-01' AND DATE '2026-03-31')
UNION ALL
SELECT 'data_team',
       (SELECT CAST(round(sum(o.opp_amount), 2) AS DOUBLE) FROM _enriched_opps AS o
        JOIN clean_crosswalk AS x ON x.hs_contact_id = o.source_hs_contact_id
        WHERE o.is_net_new_pipeline AND NOT o.is_test AND o.created_month BETWEEN DATE '2025-09-01' AND DATE '2026-03-31' AND x.sf_lead_id IS NOT NULL)
