SELECT city_id,
       count(*) AS total_buildings,
       avg(building_area) AS avg_building_area,
       avg(nearest_distance) AS avg_transport_distance,
       100 * count(*) FILTER (nearby_modes > 0) / count(*) AS transit_accessibility_pct,
       coalesce(green, 0) AS total_green_area,
       coalesce(green / nullif((max(bldg_x) - min(bldg_x)) * (max(bldg_y) - min(bldg_y)), 0), 0) AS green_space_ratio,
       100 * count(*) FILTER (nearby_green_area > 0) / count(*) AS green_accessibility_pct,
       coalesce(sum(building_area) / nullif(paved, 0), 0) AS building_to_street_ratio,
       100 * count(year) / count(*) AS buildings_with_year_data_pct,
       avg(year) AS avg_building_year,
       quantile_disc(year, 0.5) AS median_building_year,
       min(year) AS oldest_building_year,
       max(year) AS newest_building_year
FROM (SELECT *, CASE WHEN year_built > 0 THEN year_built::DOUBLE END AS year FROM ${building_results})
LEFT JOIN (SELECT city_id, sum(green_area) AS green FROM green_spaces GROUP BY ALL) USING (city_id)
LEFT JOIN (SELECT city_id, sum(street_length * street_width) AS paved FROM streets GROUP BY ALL) USING (city_id)
GROUP BY city_id, green, paved
