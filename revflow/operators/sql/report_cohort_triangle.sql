-- needs: cohort_progression
SELECT strftime(cohort_month, '%Y-%m') AS cohort, months_since, cohort_size, pct_reached_opportunity
FROM cohort_progression WHERE segment = 'All' ORDER BY cohort, months_since
