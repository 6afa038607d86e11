WITH no_stops AS (FROM transport_stops LIMIT 0), no_green AS (FROM green_spaces LIMIT 0), no_streets AS (FROM streets LIMIT 0)
SELECT missing_source, city_id, total_buildings, avg_transport_distance, transit_accessibility_pct,
       total_green_area, green_space_ratio, green_accessibility_pct, building_to_street_ratio
FROM (
    (WITH transport_stops AS (FROM no_stops) SELECT 'transport_stops' AS missing_source, * FROM ${city_metrics})
    UNION ALL
    (WITH green_spaces AS (FROM no_green) SELECT 'green_spaces', * FROM ${city_metrics})
    UNION ALL
    (WITH streets AS (FROM no_streets) SELECT 'streets', * FROM ${city_metrics})
)
