SELECT city_id, feature_id, rule, area AS green_area, centroid_x AS green_x, centroid_y AS green_y
FROM ${feature_rules} JOIN ${feature_measures} USING (city_id, feature_id)
WHERE layer = 'green'
