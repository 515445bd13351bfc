-- needs: _activity_utc
SELECT activity_id, lead_id, owner_id, timezone, activity_at, activity_at_utc FROM _activity_utc
