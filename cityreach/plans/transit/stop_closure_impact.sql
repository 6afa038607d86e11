-- "without" is a building's distance to its nearest stop once this one has closed.
WITH closures AS (
    SELECT *,
           min(distance) OVER (PARTITION BY building_id) AS nearest,
           min(distance) OVER (PARTITION BY building_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS "without",
           count(*) FILTER (distance <= 100) OVER (PARTITION BY building_id, transport_mode) AS nearby_of_mode
    FROM ${stop_distances}
    WHERE distance <= 5000
)
SELECT stop_id, city_id,
       count(*) FILTER (distance <= 100 AND coalesce("without" > 100, true)) AS lose_nearby,
       count(*) FILTER (distance <= 100 AND nearby_of_mode = 1) AS lose_mode,
       count(distance) FILTER ("without" IS NULL) AS stranded,
       coalesce(sum("without" - nearest), 0) AS added_distance
FROM transport_stops LEFT JOIN closures USING (stop_id, city_id)
GROUP BY ALL
