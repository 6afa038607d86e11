WITH vertices AS (
    SELECT feature_id, generate_subscripts(flatten(flatten(geometry)), 1) AS vertex_no, city_id AS delivered_for,
           unnest(flatten(flatten(geometry))) AS vertex
    FROM ${tagged_features}
    WHERE status = 'usable'
), shapes AS (
    WITH map_features AS (
        SELECT city_id, 0 AS feature_id, 0 AS version, MAP {'boundary': 'yes'} AS tags, '' AS tags_text,
               'MultiPolygon' AS geom_type, boundary AS geometry
        FROM cities
    )
    SELECT city_id, generate_subscripts(geometry, 1) AS shape_no, unnest(geometry) AS shape
    FROM ${tagged_features}
    WHERE status = 'usable'
), borders AS (
    SELECT * EXCLUDE ring, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM (SELECT city_id, shape_no, generate_subscripts(shape, 1) - 1 AS ring_no, unnest(shape) AS ring FROM shapes)
), trials AS (
    SELECT struct_pack(city_id, feature_id, delivered_for, vertex_no) AS pair, shape_no, ring_no,
           vertex.lon AS px, vertex.lat AS py, a.lon AS x, a.lat AS y, b.lon AS x2, b.lat AS y2
    FROM vertices JOIN borders ON vertex.lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
)
SELECT city_id, feature_id, count(version) > 0 AS delivered
FROM (SELECT DISTINCT pair.city_id, pair.feature_id FROM ${held_points})
LEFT JOIN map_features USING (city_id, feature_id)
GROUP BY ALL
