SELECT building_id, city_id, min(green_distance) AS nearest_green_distance,
       coalesce(sum(green_area) FILTER (nearby), 0) AS nearby_green_area
FROM ${green_within_radius}
GROUP BY ALL
UNION ALL
SELECT building_id, city_id, NULL, 0 FROM buildings ANTI JOIN green_spaces USING (city_id)
