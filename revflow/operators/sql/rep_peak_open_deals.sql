-- needs: _staged_opps
WITH deal AS (
  SELECT owner_id, created_date, CASE WHEN is_won OR is_closed THEN close_date ELSE DATE '2026-03-31' END AS last
  FROM _staged_opps WHERE NOT is_test AND owner_id IS NOT NULL
), day AS (
  SELECT owner_id, CAST(unnest(generate_series(created_date, last, INTERVAL 1 DAY)) AS DATE) AS day FROM deal WHERE last >= created_date
), busy AS (
  SELECT owner_id, day, count(*) AS deals FROM day GROUP BY ALL
), peak AS (
  SELECT owner_id, max(deals) AS deals FROM busy GROUP BY ALL
)
SELECT owner_id, any_value(u.full_name) AS full_name, any_value(p.deals) AS peak_deals, min(b.day) AS first_peak_day, count(*) AS days_at_peak
FROM busy AS b JOIN peak AS p USING (owner_id, deals) LEFT JOIN crm_users AS u ON u.user_id = b.owner_id
GROUP BY owner_id
