SELECT CAST(d AS DATE) AS date_day, year(d) AS year, month(d) AS month,
       CAST(date_trunc('month', d) AS DATE) AS month_start, quarter(d) AS quarter,
       CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter
FROM (
  SELECT CAST(date_trunc('year', least(min(created_date), min(close_date))) AS DATE) AS first_day,
         CAST(date_trunc('year', greatest(max(created_date), max(close_date))) + INTERVAL 1 YEAR AS DATE) AS end_day
  FROM crm_opportunities
) AS b,
LATERAL (SELECT unnest(range(b.first_day, b.end_day, INTERVAL 1 DAY)) AS d)
