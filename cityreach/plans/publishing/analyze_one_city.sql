WITH buildings AS (SELECT *, feature_id AS building_id FROM ${prepare_buildings}),
     transport_stops AS (SELECT *, feature_id AS stop_id FROM ${prepare_stops}),
     green_spaces AS (SELECT *, feature_id AS green_id FROM ${prepare_green_spaces})
SELECT city_id, building_id AS feature_id, lower(split_part(place_name, ',', 1)) AS output_prefix,
       results.* EXCLUDE (building_id, city_id)
FROM ${building_results} AS results JOIN cities USING (city_id)
WHERE place_name = 'Varnhollow, Estrany'
