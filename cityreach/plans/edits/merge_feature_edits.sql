SELECT city_id, feature_id, version, edit_id, geom_type,
       coalesce(list_count(map_values(tags)), 0)::INTEGER AS tag_count,
       coalesce(list_count(flatten(flatten(geometry))), 0)::INTEGER AS vertex_count
FROM ${merged_features}
