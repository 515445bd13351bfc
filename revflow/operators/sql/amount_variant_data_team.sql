-- needs: _variant_sums, _variant_text
SELECT v.variant_key, t.variant_label, t.source_team, t.divergence_reason, t.fix_owner, v.variant_value
FROM _variant_sums AS v JOIN _variant_text AS t ON t.variant_key = v.variant_key
WHERE v.variant_key = 'data_team'
