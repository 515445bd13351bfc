-- needs: first_threshold_crossing
SELECT hs_contact_id, mql_at FROM first_threshold_crossing
