-- needs: _deduped_opps, _staged_opps, _deduped_contacts, clean_crosswalk, flag_late_arriving_history, clean_users
SELECT d.defect, d.table_name, CAST(d.rows_affected AS BIGINT) AS rows_affected, CAST(b.base_rows AS BIGINT) AS base_rows,
       CASE WHEN b.base_rows > 0 THEN ((2 * d.rows_affected * 10000 + b.base_rows) // (2 * b.base_rows)) / 10000.0 END AS rate
FROM (
  SELECT 'duplicate_opps' AS defect, 'crm_opportunities' AS table_name,
         (SELECT count(*) FROM crm_opportunities) - (SELECT count(*) FROM _deduped_opps) AS rows_affected
  UNION ALL SELECT 'duplicate_contacts', 'mkt_contacts', (SELECT count(*) FROM mkt_contacts) - (SELECT count(*) FROM _deduped_contacts)
  UNION ALL SELECT 'null_owner', 'crm_opportunities', (SELECT count(*) FROM _staged_opps WHERE is_orphaned)
  UNION ALL SELECT 'inactive_owner', 'crm_opportunities',
    (SELECT count(*) FROM _staged_opps AS o JOIN clean_users AS u ON u.user_id = o.owner_id WHERE NOT u.is_active)
  UNION ALL SELECT 'null_account_segment', 'crm_accounts', (SELECT count(*) FROM crm_accounts WHERE coalesce(trim(segment_raw), '') = '')
  UNION ALL SELECT 'null_amount', 'crm_opportunities', (SELECT count(*) FROM _staged_opps WHERE has_null_amount)
  UNION ALL SELECT 'zero_amount', 'crm_opportunities', (SELECT count(*) FROM _staged_opps WHERE opp_amount = 0)
  UNION ALL SELECT 'non_usd', 'crm_opportunities', (SELECT count(*) FROM _staged_opps WHERE is_non_usd)
  UNION ALL SELECT 'test_opps', 'crm_opportunities', (SELECT count(*) FROM _staged_opps WHERE is_test)
  UNION ALL SELECT 'internal_contacts', 'mkt_contacts', (SELECT count(*) FROM mkt_contacts WHERE is_internal)
  UNION ALL SELECT 'broken_crosswalk', 'id_crosswalk', (SELECT count(*) FROM clean_crosswalk WHERE is_unmatched)
  UNION ALL SELECT 'late_history', 'opp_stage_history', (SELECT count(*) FROM flag_late_arriving_history WHERE is_late_arriving)
  UNION ALL SELECT 'missing_history', 'crm_opportunities',
    (SELECT count(*) FROM _staged_opps AS o WHERE o.is_closed
       AND NOT EXISTS (SELECT 1 FROM opp_stage_history AS h WHERE h.opp_id = o.opp_id))
) AS d
JOIN (
  SELECT 'crm_opportunities' AS table_name, count(*) AS base_rows FROM crm_opportunities
  UNION ALL SELECT 'mkt_contacts', count(*) FROM mkt_contacts
  UNION ALL SELECT 'crm_accounts', count(*) FROM crm_accounts
  UNION ALL SELECT 'id_crosswalk', count(*) FROM id_crosswalk
  UNION ALL SELECT 'opp_stage_history', count(*) FROM opp_stage_history
) AS b ON b.table_name = d.table_name
