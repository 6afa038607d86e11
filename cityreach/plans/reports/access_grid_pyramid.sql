SELECT city_id, cell_size, floor(bldg_x / cell_size)::BIGINT AS cell_x, floor(bldg_y / cell_size)::BIGINT AS cell_y,
       count(*) AS building_count,
       sum(building_area) AS footprint_area,
       avg(nearest_distance) AS avg_transport_distance,
       avg(year_built) FILTER (year_built > 0) AS avg_building_year,
       count(*) FILTER (nearby_modes > 0) AS near_transit,
       count(*) FILTER (nearby_green_area > 0) AS near_green
FROM ${building_results}, (SELECT unnest([250, 1000, 4000, 16000]) AS cell_size)
GROUP BY ALL
