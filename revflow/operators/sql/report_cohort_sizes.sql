-- needs: cohort_progression
SELECT strftime(cohort_month, '%Y-%m') AS cohort, max(cohort_size) AS cohort_size
FROM cohort_progression WHERE segment = 'All' GROUP BY 1 ORDER BY 1
