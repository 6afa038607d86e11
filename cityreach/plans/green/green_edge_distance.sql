WITH homes AS (
    SELECT city_id, feature_id, bldg_x AS px, bldg_y AS py FROM ${prepare_buildings}
), edges AS (
    SELECT * RENAME (feature_id AS green_id)
    FROM ${feature_segments} SEMI JOIN (FROM ${feature_rules} WHERE layer = 'green') USING (city_id, feature_id)
), trials AS (
    SELECT struct_pack(city_id, feature_id, green_id) AS pair, *
    FROM homes JOIN edges USING (city_id)
    WHERE closed AND py BETWEEN least(y, y2) AND greatest(y, y2)
), approaches AS (
    FROM homes JOIN edges USING (city_id)
), distances AS (
    SELECT city_id, feature_id, distance FROM ${segment_distances} WHERE distance <= 1000
    UNION ALL
    SELECT pair.city_id, pair.feature_id, 0 FROM ${held_points}
)
SELECT city_id, feature_id, min(distance) AS edge_distance
FROM homes LEFT JOIN distances USING (city_id, feature_id)
GROUP BY ALL
