-- needs: attribution_by_campaign
SELECT campaign,
       max(attributed_pipeline) FILTER (WHERE attribution_model = 'first_touch') AS first_touch,
       max(attributed_pipeline) FILTER (WHERE attribution_model = 'last_touch') AS last_touch,
       max(attributed_pipeline) FILTER (WHERE attribution_model = 'linear') AS linear
FROM attribution_by_campaign WHERE segment = 'All' GROUP BY campaign ORDER BY campaign NULLS LAST
