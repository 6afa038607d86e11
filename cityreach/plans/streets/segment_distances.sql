-- The rows of "approaches", which the including statement defines, with the distance from the point (px, py) to
-- the segment (x, y, x2, y2).
SELECT *, sqrt((px - x - t * dx) ^ 2 + (py - y - t * dy) ^ 2) AS distance
FROM (
    SELECT *, x2 - x AS dx, y2 - y AS dy,
           least(1, greatest(0, coalesce(((px - x) * dx + (py - y) * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS t
    FROM approaches
)
