WITH sectors AS (
    SELECT city_id, (10 * floor((degrees(atan2(x2 - x, y2 - y)) + 365) % 180 / 10))::INTEGER AS bearing,
           sum(sqrt((x2 - x) ^ 2 + (y2 - y) ^ 2)) AS length
    FROM ${street_segments} JOIN street_edges USING (edge_id)
    WHERE x != x2 OR y != y2
    GROUP BY ALL
)
SELECT city_id, sum(length) AS total_length, first(bearing ORDER BY length DESC, bearing) AS main_bearing,
       -sum(share * ln(share)) AS entropy, 1 - ((entropy - ln(2)) / ln(9)) ^ 2 AS grid_order
FROM (SELECT *, length / sum(length) OVER (PARTITION BY city_id) AS share FROM sectors)
GROUP BY city_id
