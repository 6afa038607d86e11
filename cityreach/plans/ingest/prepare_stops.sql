SELECT city_id, feature_id, rule AS transport_mode, centroid_x AS stop_x, centroid_y AS stop_y
FROM ${feature_rules} JOIN ${feature_measures} USING (city_id, feature_id)
WHERE layer = 'stop'
