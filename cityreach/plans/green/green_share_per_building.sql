SELECT building_id, city_id, count(share) AS green_count, coalesce(sum(share), 0) AS shared_green_area
FROM buildings
LEFT JOIN (
    SELECT building_id, green_area / count(*) OVER (PARTITION BY green_id) AS share FROM ${green_within_radius} WHERE nearby
) USING (building_id)
GROUP BY ALL
