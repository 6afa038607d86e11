SELECT city_id, coalesce(highway, 'unknown') AS road_class, count(*) AS edge_count,
       count(*) FILTER (by_default) AS default_width_edges,
       coalesce(sum(street_length), 0) AS total_length,
       coalesce(sum(street_length * street_width), 0) AS street_area,
       coalesce(sum(street_length * street_width) FILTER (by_default), 0) AS default_width_area
FROM (SELECT *, regexp_full_match(width, '[0-9]+\.?[0-9]*|\.[0-9]+') IS NOT TRUE AS by_default FROM street_edges)
JOIN ${prepare_streets} USING (edge_id, city_id)
GROUP BY ALL
