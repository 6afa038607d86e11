-- For edges without a bad vertex, each vertex (x, y) with the next (x2, y2); the last is paired with itself.
WITH positions AS (
    SELECT edge_id, generate_subscripts(geometry, 1) AS vertex_no, unnest(geometry, recursive := true)
    FROM street_edges
    WHERE len([1 FOR v IN geometry IF abs(v.lon) <= 180 AND abs(v.lat) < 90]) = len(geometry)
)
SELECT edge_id, x, y, coalesce(lead(x) OVER edge, x) AS x2, coalesce(lead(y) OVER edge, y) AS y2
FROM ${projected_positions}
WINDOW edge AS (PARTITION BY edge_id ORDER BY vertex_no)
