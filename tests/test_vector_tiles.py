"""Round-trip tests for vector tiles, using an independent decoder based on the Mapbox Vector Tile specification."""

import math
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cityreach.plans.publishing.tiles import building_vector_tiles
from cityreach.sources.vector_tile import draw, encode_features, encode_tiles
from tests.odd_tables import at, square
from tests.support import frame, reference_sql_result


def read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 0x80:
            return value, offset


def read_packed(data: bytes) -> list[int]:
    values, offset = [], 0
    while offset < len(data):
        value, offset = read_varint(data, offset)
        values.append(value)
    return values


def read_message(data: bytes) -> dict[int, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(data):
        tag, offset = read_varint(data, offset)
        value, offset = (8, offset) if tag & 7 == 1 else read_varint(data, offset)
        if tag & 7:
            value, offset = data[offset : offset + value], offset + value
        fields[tag >> 3].append(value)
    return fields


def signed(number: int) -> int:
    return number >> 1 ^ -(number & 1)


def read_value(data: bytes):
    ((field, (value,)),) = read_message(data).items()
    return {1: bytes.decode, 3: lambda raw: struct.unpack("<d", raw)[0], 6: signed}[
        field
    ](value)


def read_paths(commands: list[int]) -> list[list[tuple[int, int]]]:
    paths, x, y, tokens = [], 0, 0, iter(commands)
    for command in tokens:
        if command & 7 == 1:
            paths.append([])
        for _ in range(0 if command & 7 == 7 else command >> 3):
            x = x + signed(next(tokens))
            y = y + signed(next(tokens))
            paths[-1].append((x, y))
    return paths


def read_tile(data: bytes) -> tuple[str, list[tuple[dict, list]]]:
    """Decode a tile into its layer name and the properties and paths of each feature."""
    layer = read_message(read_message(data)[3][0])
    assert (layer[15], layer[5]) == ([2], [4096])
    features = []
    for feature in map(read_message, layer[2]):
        tags = read_packed(feature[2][0])
        properties = {
            layer[3][key].decode(): read_value(layer[4][value])
            for key, value in zip(tags[::2], tags[1::2])
        }
        features.append((properties, read_paths(read_packed(feature[4][0]))))
    return layer[1][0].decode(), features


def signed_area(ring: list[tuple[int, int]]) -> float:
    return (
        sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]))
        / 2
    )


def test_winding_order_follows_spec_and_degenerate_polygons_become_points():
    exterior = [(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)]
    hole = [(2, 2), (4, 2), (4, 2), (4, 4), (2, 4)]
    shapes = [[[exterior, hole], [(4, 4)]], [[[(1, 1), (2, 2)]], [[]], [(-5, 5000)]]]
    vertex_type = pa.struct({"x": pa.int64(), "y": pa.int64()})
    geometries = draw(
        pa.array(
            [[*parts, [centre]] for *parts, centre in shapes],
            pa.list_(pa.list_(pa.list_(vertex_type))),
        )
    )
    attributes = pa.array(
        [{"id": "é", "year": -3, "area": 0.1, "gone": None}, {"id": "flat", "gone": 1}]
    )
    features = b"".join(
        encode_features(geometries, attributes, pa.array([0, 3])).to_pylist()
    )
    (tile,) = encode_tiles(
        "buildings", attributes.type.names, pa.array([features])
    ).to_pylist()
    layer_name, ((properties, rings), (_, point_geometry)) = read_tile(tile)
    assert (layer_name, properties) == (
        "buildings",
        {"id": "é", "year": -3, "area": 0.1},
    )
    assert [(len(ring), signed_area(ring)) for ring in rings] == [(4, 81), (4, -4)]
    assert point_geometry == [[(-5, 5000)]]


def test_tiles_include_every_building_at_every_zoom_with_properties(
    spark, odd_dir, tmp_path
):
    tiles = frame(
        building_vector_tiles(spark, odd_dir, str(tmp_path), features_per_task=20)
    )
    buildings = reference_sql_result(odd_dir, "prepare_buildings")
    assert tiles.features.max() > 20

    properties_by_building = {}
    aggregated_counts = Counter()
    for tile in tiles.itertuples():
        path = (
            tmp_path
            / f"city_id={tile.city_id}/{tile.zoom}/{tile.tile_x}/{tile.tile_y}.mvt"
        )
        layer, features = read_tile(path.read_bytes())
        assert (layer, len(features)) == (tile.layer, tile.features)
        for properties, _ in features:
            if tile.zoom == 14:
                properties_by_building[tile.city_id, int(properties["id"])] = properties
            else:
                aggregated_counts[tile.city_id, tile.zoom] += properties["buildings"]

    city_counts = Counter(buildings.city_id)
    assert properties_by_building.keys() == set(
        zip(buildings.city_id, buildings.feature_id)
    )
    assert aggregated_counts == {
        (city, zoom): count
        for city, count in city_counts.items()
        for zoom in range(10, 14)
    }
    assert (
        tiles[tiles.zoom == 14].groupby("city_id").buildings.sum().to_dict()
        == city_counts
    )
    for expected in reference_sql_result(odd_dir, "analyze_one_city").itertuples():
        properties = properties_by_building[expected.city_id, expected.feature_id]
        assert properties["transit_distance"] == pytest.approx(
            expected.nearest_distance, abs=1e-5
        )
        assert properties["transit_modes"] == expected.nearby_modes


def test_large_footprints_are_clipped_to_each_intersecting_tile(
    spark, make_tables, tmp_path
):
    def project_to_pixels(ring):
        size = 4096 * 2**18
        return [
            (
                int(size * (lon + 180) / 360),
                int(size * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2),
            )
            for lon, lat in ring
        ]

    hall = [[at(0, 0), at(900, 0), at(900, 60), at(0, 60)]]
    courtyard = [square(0, 0, 600), square(50, 50, 500)]
    features = [
        (n, n, 1, {"building": "yes"}, None, "Polygon", [rings])
        for n, rings in enumerate((hall, courtyard))
    ]
    tiles = building_vector_tiles(
        spark, make_tables(map_features=features), str(tmp_path), 18, 18
    ).collect()
    areas, point_counts = Counter(), Counter()
    for tile in tiles:
        _, [(_, rings)] = read_tile((tmp_path / tile.path).read_bytes())
        assert all(
            -64 <= pixel <= 4160
            for ring in rings
            for vertex in ring
            for pixel in vertex
        )
        clipped_rings = [
            [tuple(min(max(pixel, 0), 4096) for pixel in vertex) for vertex in ring]
            for ring in rings
        ]
        areas[tile.city_id] += sum(map(signed_area, clipped_rings))
        point_counts[tile.city_id] += len(rings[0]) == 1
    (hall_area,), (outer_area, hole_area) = (
        [abs(signed_area(project_to_pixels(ring))) for ring in rings]
        for rings in (hall, courtyard)
    )
    assert areas == {0: hall_area, 1: outer_area - hole_area}
    # The courtyard building's centroid falls in the polygon's hole, where it is counted and rendered as a point.
    assert (
        point_counts[0],
        point_counts[1],
        sum(tile.buildings for tile in tiles),
    ) == (0, 1, 2)
