SELECT building_id, city_id, bldg_x, bldg_y, building_area,
       CASE WHEN NOT isnan(year_built) THEN year_built::INTEGER END AS year_built,
       nearest_distance, nearby_modes, nearest_green_distance, nearby_green_area
FROM buildings
JOIN ${transport_access} USING (building_id, city_id)
LEFT JOIN ${green_access} USING (building_id, city_id)
