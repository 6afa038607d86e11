SELECT building_id, city_id, building_area, if(stop_id IS NULL, 'no_stops', 'too_far') AS reason, stop_id, distance
FROM buildings LEFT JOIN ${stop_distances} USING (building_id, city_id, building_area)
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY distance, stop_id) = 1 AND coalesce(distance > 5000, true)
