SELECT city_id, radius, count(*) AS building_count,
       count(*) FILTER (nearest_distance <= radius) AS covered,
       coalesce(sum(building_area) FILTER (nearest_distance <= radius), 0) AS covered_area,
       100 * covered / building_count AS covered_pct
FROM ${nearest_stop_distances}, (SELECT unnest([100, 200, 300, 400, 500, 600, 1000, 5000]) AS radius)
GROUP BY city_id, radius
