SELECT city_id, feature_id, version, edit_id, edit_kind, edited_at AS valid_from, lead(edited_at) OVER feature AS valid_to,
       lead(version) OVER feature IS NULL AND edit_kind != 'delete' AS is_live
FROM ${feature_versions}
WINDOW feature AS (PARTITION BY city_id, feature_id ORDER BY version)
