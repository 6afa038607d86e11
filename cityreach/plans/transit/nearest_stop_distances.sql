-- Every building with the distance to its city's nearest stop, however far, and the modes within 100 m.
SELECT buildings.*, nearest_distance, coalesce(nearby_modes, 0) AS nearby_modes
FROM buildings
LEFT JOIN (
    SELECT city_id, building_id, min(distance) AS nearest_distance,
           count(DISTINCT transport_mode) FILTER (distance <= 100) AS nearby_modes
    FROM ${stop_distances}
    GROUP BY ALL
) USING (city_id, building_id)
