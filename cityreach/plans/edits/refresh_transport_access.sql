WITH merged AS ${merged_features},
     earlier AS ${mapped_transport_access},
     later AS (WITH map_features AS (FROM merged) FROM ${mapped_transport_access})
SELECT city_id, building_id AS feature_id,
       CASE WHEN earlier.building_id IS NULL THEN 'added'
            WHEN later.building_id IS NULL THEN 'removed'
            WHEN earlier.nearby_modes != later.nearby_modes
              OR abs(earlier.nearest_distance - later.nearest_distance) > 0.001
              OR (earlier.nearest_distance IS NULL) != (later.nearest_distance IS NULL) THEN 'changed' END AS change_kind,
       earlier.nearest_distance AS old_distance, later.nearest_distance AS new_distance,
       earlier.nearby_modes AS old_modes, later.nearby_modes AS new_modes
FROM earlier FULL JOIN later USING (city_id, building_id)
WHERE change_kind IS NOT NULL
