WITH map_features AS (
    SELECT * REPLACE (edit_id AS feature_id), NULL::VARCHAR AS tags_text FROM feature_edits WHERE edit_kind != 'delete'
), buildings AS (SELECT * RENAME (feature_id AS building_id) FROM ${prepare_buildings})
SELECT edit_id, city_id, feature_id, nearest_distance, coalesce(nearby_modes, 0) AS nearby_modes,
       nearest_green_distance, coalesce(nearby_green_area, 0) AS nearby_green_area
FROM buildings
JOIN (SELECT DISTINCT edit_id, feature_id FROM feature_edits) ON edit_id = building_id
LEFT JOIN ${transport_access} USING (building_id, city_id)
LEFT JOIN ${green_access} USING (building_id, city_id)
