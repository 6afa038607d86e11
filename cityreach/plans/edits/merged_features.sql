-- The features that are left after all edits, laid out like map_features.
FROM ${feature_versions}
QUALIFY version = max(version) OVER (PARTITION BY city_id, feature_id) AND edit_kind != 'delete'
