SELECT stop_id, s.city_id, s.transport_mode, count(distance) AS building_count,
       coalesce(sum(building_area), 0) AS served_area, avg(distance) AS avg_distance, max(distance) AS max_distance
FROM transport_stops AS s
LEFT JOIN (FROM ${nearest_stops_ranked} WHERE stop_rank = 1) USING (stop_id)
LEFT JOIN buildings USING (building_id)
GROUP BY ALL
