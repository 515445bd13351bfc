-- needs: metric_values
SELECT * FROM metric_values
