WITH buildings AS (SELECT *, feature_id AS building_id FROM ${prepare_buildings}),
     transport_stops AS (SELECT *, feature_id AS stop_id FROM ${prepare_stops}),
     green_spaces AS (SELECT *, feature_id AS green_id FROM ${prepare_green_spaces}),
     streets AS ${prepare_streets}
SELECT * FROM (SELECT city_id, place_name FROM cities) JOIN ${city_metrics} USING (city_id)
