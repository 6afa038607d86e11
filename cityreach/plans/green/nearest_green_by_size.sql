SELECT b.building_id, min_area, b.city_id, green_id, green_area, green_distance
FROM (SELECT building_id, city_id, unnest([0, 10000]) AS min_area FROM buildings) AS b
LEFT JOIN ${green_within_radius} AS g ON g.building_id = b.building_id AND green_area >= min_area
QUALIFY row_number() OVER (PARTITION BY b.building_id, min_area ORDER BY green_distance, green_id) = 1
