WITH compared AS (
    SELECT city_id, metric, value,
           round(value, 6) * if(metric IN ('avg_transport_distance', 'median_building_year'), -1, 1) AS merit
    FROM ${city_metrics} UNPIVOT INCLUDE NULLS (value FOR metric IN (
        avg_transport_distance, transit_accessibility_pct, green_accessibility_pct,
        green_space_ratio, building_to_street_ratio, median_building_year))
)
SELECT own.city_id, metric, place_name, own.value,
       CASE WHEN own.value IS NOT NULL THEN 1 + count(*) FILTER (other.merit > own.merit) END::INTEGER AS city_rank,
       count(other.value)::INTEGER AS cities_ranked
FROM compared AS own LEFT JOIN cities USING (city_id) JOIN compared AS other USING (metric)
GROUP BY own.city_id, metric, place_name, own.value
