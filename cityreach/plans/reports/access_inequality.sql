WITH results AS ${building_results}, measured AS (
    SELECT city_id, 'nearest_distance' AS measure, nearest_distance AS value FROM results WHERE value IS NOT NULL
    UNION ALL
    SELECT city_id, 'nearby_green_area', coalesce(nearby_green_area, 0) FROM results
), spread AS (
    SELECT city_id, measure, count(*) AS n, avg(value) AS mean_value, list(value ORDER BY value) AS ascending
    FROM measured
    GROUP BY ALL
), differences AS (
    SELECT city_id, measure, sum(abs(a.value - b.value)) AS total
    FROM measured AS a JOIN measured AS b USING (city_id, measure)
    GROUP BY ALL
)
SELECT city_id, measure, n AS building_count, mean_value,
       ascending[(n + 9) // 10] AS p10, ascending[(n + 1) // 2] AS p50, ascending[(9 * n + 9) // 10] AS p90,
       if(total = 0, 0, total / (2 * n * n * mean_value)) AS gini
FROM spread JOIN differences USING (city_id, measure)
