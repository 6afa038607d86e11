-- Each version is prepared as if it were a feature of its own.
WITH versions AS (
    SELECT *, lead(version) OVER (PARTITION BY city_id, feature_id ORDER BY version) AS next_version
    FROM ${feature_versions}
), stops AS (
    WITH map_features AS (SELECT * REPLACE (struct_pack(id := feature_id, version, next_version) AS feature_id) FROM versions)
    SELECT city_id, unnest(feature_id), transport_mode, stop_x, stop_y FROM ${prepare_stops}
), compared AS (
    SELECT city_id, id AS feature_id, version, transport_mode,
           sqrt((newer.stop_x - older.stop_x) ^ 2 + (newer.stop_y - older.stop_y) ^ 2) AS moved_distance,
           CASE WHEN older.stop_x IS NULL THEN 'opened' WHEN newer.stop_x IS NULL THEN 'closed' ELSE 'moved' END AS change_kind
    FROM stops AS newer
    FULL JOIN (SELECT * REPLACE (next_version AS version) FROM stops) AS older USING (city_id, id, version, transport_mode)
)
SELECT city_id, feature_id, version, transport_mode, change_kind, moved_distance, edited_at
FROM compared JOIN versions USING (city_id, feature_id, version)
WHERE edit_id IS NOT NULL AND (change_kind != 'moved' OR moved_distance > 100)
