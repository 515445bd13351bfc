-- needs: cohort_progression
SELECT * FROM (
  SELECT cohort_month, segment, months_since, reached_opportunity,
         lag(reached_opportunity) OVER (PARTITION BY cohort_month, segment ORDER BY months_since) AS prev_reached_opportunity
  FROM cohort_progression
) WHERE reached_opportunity < prev_reached_opportunity
