SELECT building_id, city_id, nearest_distance,
       rank() OVER (PARTITION BY city_id ORDER BY nearest_distance) AS city_rank,
       rank() OVER (ORDER BY nearest_distance) AS overall_rank,
       (1 + 5 * (city_rank - 1) // count(*) OVER (PARTITION BY city_id))::INTEGER AS city_quintile
FROM ${transport_access}
WHERE nearest_distance IS NOT NULL
