SELECT building_id AS id, city_id, 'Feature' AS feature_type, 'Point' AS geometry_type, bldg_x AS x, bldg_y AS y,
       building_area, year_built, nearest_distance AS transit_distance, nearby_modes AS transit_modes,
       nearest_green_distance AS green_distance, nearby_green_area
FROM ${building_results}
