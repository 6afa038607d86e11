SELECT city_id, age_period, count(*) AS building_count,
       avg(building_area) AS avg_building_area,
       avg(nearest_distance) AS avg_transport_distance,
       avg(nearest_green_distance) AS avg_green_distance,
       100 * count(*) FILTER (nearby_modes > 0) / count(*) AS transit_accessibility_pct,
       100 * count(*) FILTER (nearby_green_area > 0) / count(*) AS green_accessibility_pct
FROM ${building_results} JOIN (SELECT building_id, age_period FROM ${building_periods}) USING (building_id)
GROUP BY ALL
