SELECT city_id, feature_id, centroid_x AS bldg_x, centroid_y AS bldg_y, area AS building_area, year_built
FROM ${feature_rules}
JOIN ${feature_measures} USING (city_id, feature_id)
LEFT JOIN ${year_from_tags} USING (city_id, feature_id)
WHERE layer = 'building'
