SELECT * EXCLUDE (rn, email, is_internal), lower(email) AS email,
       coalesce(is_internal, false) AS is_internal
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY lower(email), CASE WHEN email IS NULL THEN hs_contact_id END
      ORDER BY created_at NULLS LAST, hs_contact_id) AS rn
  FROM mkt_contacts
) WHERE rn = 1
