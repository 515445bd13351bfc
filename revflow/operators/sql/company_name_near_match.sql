-- needs: contact_account_match
WITH typed AS (
  SELECT trim(regexp_replace(lower(account_name_freetext), '[ \t\n\r]+', ' ', 'g')) AS name, count(*) AS n FROM mkt_contacts
  WHERE hs_contact_id IN (SELECT hs_contact_id FROM contact_account_match WHERE match_kind = 'none') GROUP BY 1
), known AS (
  SELECT trim(regexp_replace(lower(account_name), '[ \t\n\r]+', ' ', 'g')) AS name, count(*) AS n FROM crm_accounts GROUP BY 1
), pieces AS (
  SELECT name, n, list_distinct(list_transform(range(1, length(name)), lambda i: substring(name, i, 2))) AS p, false AS is_account FROM typed
  UNION ALL SELECT name, n, list_distinct(list_transform(range(1, length(name)), lambda i: substring(name, i, 2))), true FROM known
), pair AS (
  SELECT a.name AS contact_name, b.name AS account_name, a.n AS contacts, b.n AS accounts, len(a.p) + len(b.p) AS total, len(list_intersect(a.p, b.p)) AS shared
  FROM pieces AS a JOIN pieces AS b ON NOT a.is_account AND b.is_account AND len(a.p) > 0 AND len(b.p) > 0
)
SELECT contact_name, account_name, shared / (total - shared) AS similarity, contacts, accounts FROM pair WHERE 5 * shared >= 3 * (total - shared)
