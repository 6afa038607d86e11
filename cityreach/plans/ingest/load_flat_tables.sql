WITH stored AS (
    SELECT city_id, 'buildings' AS table_name, year_built IS NULL OR isnan(year_built) AS no_year FROM buildings
    UNION ALL SELECT city_id, 'transport_stops', false FROM transport_stops
    UNION ALL SELECT city_id, 'green_spaces', false FROM green_spaces
    UNION ALL SELECT city_id, 'streets', false FROM streets
), wanted AS (
    SELECT city_id, unnest(['buildings', 'transport_stops', 'green_spaces', 'streets']) AS table_name
    FROM (SELECT city_id FROM cities UNION SELECT city_id FROM stored)
)
SELECT city_id, table_name, count(no_year) AS row_count, count(*) FILTER (no_year) AS null_years,
       city_id IN (SELECT city_id FROM cities) AS listed
FROM wanted LEFT JOIN stored USING (city_id, table_name)
GROUP BY city_id, table_name
