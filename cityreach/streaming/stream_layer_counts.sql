WITH merged AS ${merged_features}
FROM (
    WITH map_features AS (FROM merged)
    SELECT city_id, rule, count(*) AS feature_count, sum(area) AS total_area
    FROM ${feature_rules} JOIN ${feature_measures} USING (city_id, feature_id)
    GROUP BY ALL
)
