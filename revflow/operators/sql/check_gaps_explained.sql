-- needs: metric_reconciliation
SELECT metric_name, variant_key FROM metric_reconciliation
WHERE variant_key <> 'canonical'
  AND (abs_delta IS NULL OR canonical_value IS NULL OR divergence_reason IS NULL OR fix_owner IS NULL)
