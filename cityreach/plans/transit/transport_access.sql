SELECT building_id, city_id, nearest_distance, nearby_modes
FROM ${nearest_stop_distances}
WHERE nearest_distance IS NULL OR nearest_distance <= 5000
