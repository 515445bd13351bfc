-- needs: _activity_utc
SELECT lead_id, activity_id AS first_activity_id, activity_at_utc AS first_activity_at_utc,
       owner_id AS first_activity_owner_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY activity_at_utc NULLS LAST, activity_id NULLS LAST) AS rn
  FROM _activity_utc
) WHERE rn = 1
