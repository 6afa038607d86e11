WITH approaches AS (
    SELECT building_id, edge_id, bldg_x AS px, bldg_y AS py, x, y, x2, y2
    FROM ${street_segments} JOIN ${prepare_streets} USING (edge_id) JOIN buildings USING (city_id)
    WHERE street_length > 0
), tied AS (
    SELECT building_id, edge_id, min(distance) OVER (PARTITION BY building_id) AS street_distance
    FROM ${segment_distances}
    WHERE distance <= 1001
    QUALIFY street_distance <= 1000 AND distance <= street_distance + 0.001
)
SELECT building_id, buildings.city_id, edge_id, highway, street_distance
FROM buildings
LEFT JOIN (SELECT building_id, street_distance, min(edge_id) AS edge_id FROM tied GROUP BY ALL) USING (building_id)
LEFT JOIN street_edges USING (edge_id)
