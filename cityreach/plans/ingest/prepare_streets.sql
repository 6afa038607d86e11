SELECT edge_id, city_id,
       CASE WHEN len(geometry) = 0 THEN 0 ELSE length END AS street_length,
       CASE WHEN regexp_full_match(width, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN width::DOUBLE ELSE 5 END AS street_width
FROM street_edges
LEFT JOIN (SELECT edge_id, sum(sqrt((x2 - x) ^ 2 + (y2 - y) ^ 2)) AS length FROM ${street_segments} GROUP BY ALL)
    USING (edge_id)
