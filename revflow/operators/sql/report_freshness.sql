-- needs: source_freshness
SELECT source_name, last_synced_at, age_hours, freshness_status FROM source_freshness
ORDER BY age_hours DESC NULLS FIRST, source_name
