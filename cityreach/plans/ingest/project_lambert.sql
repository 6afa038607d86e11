WITH shapes AS (
    SELECT city_id, feature_id, generate_subscripts(geometry, 1)::INTEGER - 1 AS shape_no, unnest(geometry) AS shape
    FROM ${tagged_features}
    WHERE status = 'usable'
), rings AS (
    SELECT * EXCLUDE shape, generate_subscripts(shape, 1)::INTEGER - 1 AS ring_no, unnest(shape) AS ring FROM shapes
), positions AS (
    SELECT * EXCLUDE ring, generate_subscripts(ring, 1)::INTEGER - 1 AS vertex_no, unnest(ring, recursive := true)
    FROM rings
)
SELECT city_id, feature_id, shape_no, ring_no, vertex_no, x, y FROM ${projected_positions}
