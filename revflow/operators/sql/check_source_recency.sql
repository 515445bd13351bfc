-- needs: source_freshness
SELECT source_name, age_hours FROM source_freshness WHERE freshness_status = 'Stale'
