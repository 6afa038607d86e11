WITH segments AS (
    SELECT *, sqrt((x2 - x) ^ 2 + (y2 - y) ^ 2) AS length,
           (x - ring_x) * (y2 - ring_y) - (x2 - ring_x) * (y - ring_y) AS product
    FROM ${feature_segments}
), rings AS (
    SELECT city_id, feature_id,
           abs(sum(product)) / 2 * CASE WHEN ring_no = 0 THEN 1 ELSE -1 END AS weight,
           ring_x + sum(product * (x - ring_x + (x2 - ring_x))) / (3 * sum(product)) AS x,
           ring_y + sum(product * (y - ring_y + (y2 - ring_y))) / (3 * sum(product)) AS y
    FROM segments
    WHERE closed
    GROUP BY city_id, feature_id, shape_no, ring_no, ring_x, ring_y
    HAVING sum(product) != 0
), surfaces AS (
    SELECT city_id, feature_id, sum(weight) AS area, sum(weight * x) / sum(weight) AS x, sum(weight * y) / sum(weight) AS y
    FROM rings
    GROUP BY ALL
    HAVING sum(weight) > 0
), outlines AS (
    SELECT city_id, feature_id, sum(length) AS length,
           coalesce(sum(length * (x + x2) / 2) / nullif(sum(length), 0), avg(x)) AS x,
           coalesce(sum(length * (y + y2) / 2) / nullif(sum(length), 0), avg(y)) AS y
    FROM segments
    GROUP BY ALL
)
SELECT city_id, feature_id, coalesce(area, 0) AS area, length,
       coalesce(surfaces.x, outlines.x) AS centroid_x, coalesce(surfaces.y, outlines.y) AS centroid_y
FROM outlines LEFT JOIN surfaces USING (city_id, feature_id)
