-- Every version of every feature, laid out like map_features.
WITH snapshot AS ${tagged_features}
SELECT city_id, feature_id, version, NULL::BIGINT AS edit_id, 'snapshot' AS edit_kind, NULL::TIMESTAMPTZ AS edited_at,
       tags, NULL::VARCHAR AS tags_text, geom_type, geometry
FROM snapshot
UNION ALL
SELECT city_id, feature_id, e.version, edit_id, edit_kind, edited_at, e.tags, NULL, e.geom_type, e.geometry
FROM feature_edits AS e LEFT JOIN snapshot USING (city_id, feature_id)
WHERE snapshot.version IS NULL OR e.version > snapshot.version
QUALIFY row_number() OVER (PARTITION BY city_id, feature_id, e.version ORDER BY edit_id DESC) = 1
