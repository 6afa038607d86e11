SELECT city_id, place_name,
       if(total_buildings > 0, 'complete', 'no_buildings') AS status,
       (SELECT count(*) FROM buildings AS t WHERE t.city_id = cities.city_id) AS input_buildings,
       coalesce(total_buildings, 0) AS analyzed_buildings,
       (SELECT count(*) FROM transport_stops AS t WHERE t.city_id = cities.city_id) AS stop_count,
       (SELECT count(*) FROM green_spaces AS t WHERE t.city_id = cities.city_id) AS green_count,
       avg_transport_distance, transit_accessibility_pct, green_accessibility_pct, building_to_street_ratio
FROM cities LEFT JOIN ${city_metrics} USING (city_id)
