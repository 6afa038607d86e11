SELECT building_id, city_id,
       count(*) FILTER (distance <= 100) AS stops_100,
       count(*) FILTER (distance <= 600) AS stops_600,
       count(distance) AS stops_5000,
       count(DISTINCT transport_mode) AS modes_5000,
       avg(distance) AS avg_distance
FROM buildings LEFT JOIN (FROM ${stop_distances} WHERE distance <= 5000) USING (building_id, city_id)
GROUP BY ALL
