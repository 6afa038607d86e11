-- The transit access of the buildings and stops in map_features.
WITH buildings AS (SELECT *, feature_id AS building_id FROM ${prepare_buildings}),
     transport_stops AS (SELECT *, feature_id AS stop_id FROM ${prepare_stops})
FROM ${transport_access}
