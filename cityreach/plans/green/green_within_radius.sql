SELECT building_id, green_id, city_id, green_area,
       sqrt((bldg_x - green_x) * (bldg_x - green_x) + (bldg_y - green_y) * (bldg_y - green_y)) AS green_distance,
       green_distance <= 500 AS nearby
FROM buildings JOIN green_spaces USING (city_id)
WHERE green_distance <= 1000
