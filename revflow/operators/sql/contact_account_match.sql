WITH company AS (
  SELECT account_id, trim(regexp_replace(lower(account_name), '[ \t\n\r]+', ' ', 'g')) AS name FROM crm_accounts
), person AS (
  SELECT row_number() OVER () AS n, hs_contact_id,
         nullif(trim(regexp_replace(lower(account_name_freetext), '[ \t\n\r]+', ' ', 'g')), '') AS name
  FROM mkt_contacts
), matched AS (
  SELECT p.n, p.hs_contact_id, count(*) FILTER (WHERE c.name = p.name) AS full_n,
         count(*) FILTER (WHERE starts_with(c.name, p.name || ' ')) AS short_n,
         min(c.account_id) FILTER (WHERE c.name = p.name) AS full_id,
         min(c.account_id) FILTER (WHERE starts_with(c.name, p.name || ' ')) AS short_id
  FROM person AS p LEFT JOIN company AS c ON starts_with(c.name, p.name)
  GROUP BY p.n, p.hs_contact_id
)
SELECT hs_contact_id, CASE WHEN full_n > 0 THEN 'full' WHEN short_n > 0 THEN 'short' ELSE 'none' END AS match_kind,
       CASE WHEN full_n > 0 THEN full_n ELSE short_n END AS candidates,
       CASE WHEN full_n = 1 THEN full_id WHEN full_n = 0 AND short_n = 1 THEN short_id END AS account_id
FROM matched
