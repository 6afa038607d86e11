WITH cells AS (
    SELECT city_id, floor(bldg_x / 250)::BIGINT AS cell_x, floor(bldg_y / 250)::BIGINT AS cell_y,
           count(*) AS building_count, avg(nearest_distance) AS avg_distance
    FROM ${nearest_stop_distances}
    WHERE nearest_distance <= 5000
    GROUP BY ALL
), compared AS (
    SELECT own.*, other.avg_distance AS value,
           (abs(other.cell_x - own.cell_x) <= 1 AND abs(other.cell_y - own.cell_y) <= 1)::INTEGER AS weight
    FROM cells AS own JOIN cells AS other USING (city_id)
), scored AS (
    SELECT city_id, cell_x, cell_y, building_count, avg_distance,
           CASE WHEN stddev_pop(value) >= 0.001 THEN sum(weight * value) - avg(value) * sum(weight) END / nullif(
               stddev_pop(value) * sqrt((count(*) * sum(weight) - sum(weight) ^ 2) / nullif(count(*) - 1, 0)), 0
           ) AS z_score
    FROM compared
    GROUP BY ALL
)
SELECT *, CASE WHEN z_score >= 1.96 THEN 'far' WHEN z_score <= -1.96 THEN 'near' ELSE 'ordinary' END AS stops_are
FROM scored
