-- needs: metric_reconciliation
SELECT variant_key, variant_value, canonical_value, abs_delta, pct_delta
FROM metric_reconciliation WHERE metric_name = 'pipeline_created'
ORDER BY variant_value DESC NULLS LAST, variant_key
