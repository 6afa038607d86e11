"""Input table schemas. ``lon`` and ``lat`` are in degrees; ``x`` and ``y`` are in Lambert-93 metres."""

VERTEX = "struct<lon: double, lat: double>"
# An array of shapes, each an array of rings. The first ring is the exterior and the rest are holes.
SHAPES = f"array<array<array<{VERTEX}>>>"

SCHEMAS = {
    "cities": f"city_id bigint, place_name string, boundary {SHAPES}",
    "map_features": (
        "feature_id bigint, city_id bigint, version int, tags map<string, string>, tags_text string, "
        f"geom_type string, geometry {SHAPES}"
    ),
    "feature_edits": (
        "edit_id bigint, feature_id bigint, city_id bigint, version int, edit_kind string, edited_at timestamp, "
        f"received_at timestamp, tags map<string, string>, geom_type string, geometry {SHAPES}"
    ),
    "street_edges": (
        "edge_id bigint, city_id bigint, from_node bigint, to_node bigint, way_id bigint, highway string, "
        f"street_name string, oneway boolean, lanes string, width string, geometry array<{VERTEX}>"
    ),
    "street_nodes": "node_id bigint, city_id bigint, lon double, lat double",
    "districts": (
        "district_id bigint, city_id bigint, district_name string, outline array<struct<x: double, y: double>>"
    ),
    "buildings": (
        "building_id string, city_id bigint, bldg_x double, bldg_y double, building_area double, year_built double"
    ),
    "transport_stops": "stop_id string, city_id bigint, transport_mode string, stop_x double, stop_y double",
    "green_spaces": "green_id string, city_id bigint, green_area double, green_x double, green_y double",
    "streets": "street_id string, city_id bigint, street_length double, street_width double",
}

# Schemas of the flat tables derived from the raw inputs.
PREPARED_SCHEMAS = {
    "prepared_buildings": (
        "city_id bigint, feature_id bigint, bldg_x double, bldg_y double, building_area double, year_built int"
    ),
    "prepared_stops": "city_id bigint, feature_id bigint, transport_mode string, stop_x double, stop_y double",
    "prepared_green_spaces": (
        "city_id bigint, feature_id bigint, rule string, green_area double, green_x double, green_y double"
    ),
    "prepared_streets": "edge_id bigint, city_id bigint, street_length double, street_width double",
}
