SELECT building_id, city_id,
       min(distance) FILTER (transport_mode = 'bus') AS bus_distance,
       min(distance) FILTER (transport_mode = 'train') AS train_distance,
       min(distance) FILTER (transport_mode = 'tram') AS tram_distance,
       min(distance) FILTER (transport_mode = 'subway') AS subway_distance
FROM buildings LEFT JOIN (FROM ${stop_distances} WHERE distance <= 5000) USING (building_id, city_id)
GROUP BY ALL
