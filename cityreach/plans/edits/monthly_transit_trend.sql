-- Each month's map of a city is analysed as if it were a city of its own.
WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(edited_at)))::DATE AS month_start FROM feature_edits
), versions AS (
    SELECT city_id, feature_id, version, NULL::BIGINT AS edit_id, 'snapshot' AS edit_kind,
           NULL::TIMESTAMPTZ AS edited_at, tags, tags_text, geom_type, geometry
    FROM map_features
    UNION ALL
    SELECT city_id, feature_id, version, edit_id, edit_kind, edited_at, tags, NULL, geom_type, geometry
    FROM feature_edits
), states AS (
    FROM versions, months
    WHERE edited_at IS NULL OR make_timestamp(epoch_us(edited_at)) < month_start + INTERVAL 1 MONTH
    QUALIFY edit_kind != 'delete' AND row_number() OVER (
        PARTITION BY month_start, city_id, feature_id ORDER BY version DESC, edit_id DESC NULLS FIRST) = 1
)
FROM (
    WITH map_features AS (SELECT * REPLACE (struct_pack(id := city_id, month_start) AS city_id) FROM states)
    SELECT place.id AS city_id, place.month_start, count(*) AS total_buildings, coalesce(stops, 0) AS stop_count,
           avg(nearest_distance) AS avg_transport_distance,
           100 * count(*) FILTER (nearby_modes > 0) / count(*) AS transit_accessibility_pct
    FROM (SELECT * RENAME (city_id AS place) FROM ${mapped_transport_access})
    LEFT JOIN (SELECT city_id AS place, count(*) AS stops FROM ${prepare_stops} GROUP BY ALL) USING (place)
    GROUP BY place, stops
)
