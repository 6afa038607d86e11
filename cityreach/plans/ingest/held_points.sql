-- The distinct values of "pair" whose point a shape holds. The including statement defines "trials": each pair's
-- point (px, py) with those edges (x, y, x2, y2) of each shape_no and ring_no that reach its height.
WITH rings AS (
    SELECT pair, shape_no, ring_no,
           count(*) FILTER ((y > py) != (y2 > py) AND px < x + (x2 - x) * (py - y) / nullif(y2 - y, 0)) % 2 = 1 AS odd,
           bool_or((x2 - x) * (py - y) = (y2 - y) * (px - x) AND px BETWEEN least(x, x2) AND greatest(x, x2)) AS on_edge
    FROM trials
    GROUP BY pair, shape_no, ring_no
)
SELECT DISTINCT pair
FROM rings
GROUP BY pair, shape_no
HAVING bool_or(ring_no = 0 AND (odd OR on_edge)) AND NOT bool_or(ring_no > 0 AND odd AND NOT on_edge)
