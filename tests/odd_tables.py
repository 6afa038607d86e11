"""Small input tables covering the edge cases that the jobs must handle.

All names, locations and texts are synthetic. Malformed and code-like values are intentional.

City 1 has every kind of data, and city 2 overlaps it. City 3 has only buildings, city 4 has negative
coordinates, city 5 is empty, city 6 has only stops, and city 9 is missing from the cities table.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count

# Projected coordinates of longitude 3, latitude 46.5, in metres.
X0, Y0 = 700_000.0, 6_600_000.0
MODES = ("bus", "bus", "bus", "train", "tram", "subway")
YEARS = (
    None,
    math.nan,
    0.0,
    1200.0,
    1799.0,
    1800.0,
    1899.0,
    1944.0,
    1945.0,
    1970.0,
    1999.0,
    2009.0,
    2010.0,
    2150.0,
)
DATES = (
    "1931",
    " 1931 ",
    "01931",
    "+1931",
    "-1931",
    "c. 1912",
    "1930s",
    "2099; 1931",
    "950",
    "",
    "1875-01",
    "é1931",
)
WIDTHS = (
    None,
    None,
    "3.5",
    "3.",
    ".5",
    "08",
    "0",
    "5",
    "7 m",
    "3,5",
    "['4', '6']",
    " 4",
    "1e2",
    ".",
    "",
    "4\n",
    "٣",
)
TAG_TEXTS = (
    '{"building": "yes", "year": "1901"}',
    "{'building': 'house', 'name': \"Miller's\"}",
    '{"building": "yes", "building": null, "leisure": "park"}',
    '{"highway": "path", "highway": "bus_stop", "name": "caf\\u00e9 \\"Nord\\""}',
    '{"building": "yes", "start_date": "19',
    '{"building": "yes"} and more',
    "dict(building='yes')",
    "{}",
    "",
    None,
)
TAGS = (
    {"building": "yes"},
    {"building": "house", "building:levels": "2"},
    {"building": "", "railway": "station"},
    {"building": None, "leisure": "garden"},
    {"highway": "bus_stop"},
    {"highway": "bus_stop", "railway": "tram_stop"},
    {"railway": "subway_entrance"},
    {"highway": "Bus_Stop", "leisure": "park;garden", "Building": "yes"},
    {"landuse": "park", "leisure": "park"},
    {"landuse": "forest", "note": "very long " * 2000},
    {},
)


def at(east: float, north: float) -> tuple[float, float]:
    """Convert an offset in metres from the projection origin to approximate (longitude, latitude)."""
    return 3 + east / 76_700, 46.5 + north / 111_100


def square(east: float, north: float, side: float) -> list[tuple[float, float]]:
    """Return a closed square ring with the given south-west corner and side length."""
    return [
        at(east + dx * side, north + dy * side)
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ]


def point(east: float, north: float) -> tuple[str, list]:
    return "Point", [[[at(east, north)]]]


def polygon(east: float, north: float, side: float = 20) -> tuple[str, list]:
    return "Polygon", [[square(east, north, side)]]


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    features = _features(rng)
    return {
        "cities": _cities(),
        "map_features": features,
        "feature_edits": _edits(rng, features),
        "districts": _districts(),
        **_street_network(rng),
        **_flat_tables(rng),
    }


def _cities() -> list[tuple]:
    return [
        (
            1,
            "Varnhollow, Estrany",
            [[square(0, 0, 600), square(200, 200, 200)], [square(800, 800, 300)[:-1]]],
        ),
        (2, "Åby/Öst, North, Estrany", [[square(500, 0, 600)[::-1]]]),
        (3, "Varnhollow", None),
        (4, "_Low Marsh , Estrany", [[[at(0, 0), (None, 46.5), at(900, 900)]]]),
        (5, "Empty, Estrany", []),
        (6, "Empty, Estrany", [[[at(100, 100)]]]),
    ]


def _geometries(east: float, north: float) -> list[tuple]:
    exterior = square(east, north, 120)
    hole = square(east + 40, north + 40, 40)
    start = at(east, north)
    end = at(east + 30, north + 10)
    return [
        *[polygon(east, north, side) for side in (11, 17, 23, 47)],
        *[point(east + 3, north + 7)] * 3,
        ("Polygon", [[exterior[::-1], hole]]),
        ("Polygon", [[square(east, north, 37)[:-1]]]),
        ("Polygon", [[[start, end, start]]]),
        (
            "Polygon",
            [[square(east + 13, north + 13, 9), square(east + 1, north + 1, 59)]],
        ),
        ("MultiPolygon", [[exterior, hole], [square(east + 250, north, 33)]]),
        ("LineString", [[square(east, north, 27)]]),
        ("LineString", [[[end, end]]]),
        (None, [[[start, end, at(east + 5, north + 80)]]]),
        ("polygon", [[square(east, north, 29)]]),
        ("Polygon", None),
        ("Polygon", []),
        ("Polygon", [[exterior], None]),
        ("Polygon", [[exterior, []]]),
        ("Polygon", [[[start, None, end]]]),
        ("Point", [[[(math.nan, 46.5)]]]),
        ("Point", [[[(181.0, 46.5)]]]),
        ("Point", [[[(3.0, -90.0)]]]),
    ]


def _random_feature_content(rng: random.Random) -> tuple:
    tags = dict(rng.choice(TAGS))
    for key in rng.sample(
        ("start_date", "year_built", "year", "construction:date", "built"),
        rng.randrange(4),
    ):
        tags[key] = rng.choice(DATES)
    return tags, *rng.choice(
        _geometries(rng.randrange(0, 1100, 100), rng.randrange(0, 1100, 100))
    )


def _features(rng: random.Random) -> list[tuple]:
    rows = []
    for feature_id in range(1, 321):
        tags, geom_type, geometry = _random_feature_content(rng)
        tags = None if feature_id % 5 == 0 else tags
        content = (rng.randint(1, 3), tags, rng.choice(TAG_TEXTS), geom_type, geometry)
        for city in rng.choice([(1,), (1,), (1,), (2,), (1, 2), (9,)]):
            rows += [(feature_id, city, *content)] * rng.choice((1, 1, 1, 2, 3))
    return rows + [
        (401, 1, 1, {"building": "yes"}, None, *polygon(9000, 0)),
        (402, 3, 1, {"building": "shed"}, None, *polygon(0, 0)),
        (403, 3, 1, {"building": "shed"}, None, *polygon(1, 1)),
        (404, 6, 1, {"highway": "bus_stop"}, None, "Point", [[[(180.0, 89.0)]]]),
        (405, 2, 1, {"landuse": "meadow"}, None, *polygon(900, -3000, 3500)),
    ]


def _edits(rng: random.Random, features: list[tuple]) -> list[tuple]:
    feature_keys = (
        [row[:2] for row in rng.sample(features, 50)]
        + [(500 + n, 1) for n in range(10)]
        + [(1, 1)] * 10
    )
    rows = []
    for edit_id in range(1, 241):
        action = rng.choice(
            ("create", "modify", "modify", "modify", "delete", "Delete")
        )
        edited_at = day(
            rng.choice((rng.uniform(0, 58), 31, 31 - 1 / 86_400, rng.uniform(90, 119)))
        )
        received_at = edited_at + timedelta(
            seconds=rng.choice((0, 5, 3600, 3600.5, 5_000_000))
        )
        content = (
            (None, None, None)
            if action == "delete" and edit_id % 2
            else _random_feature_content(rng)
        )
        row = (
            edit_id,
            *rng.choice(feature_keys),
            rng.choice((1, 2, 3, 4, 5, 70_000)),
            action,
            edited_at,
            received_at,
            *content,
        )
        rows += [row] * rng.choice((1, 1, 2))
    stop_tags = {"highway": "bus_stop"}
    return rows + [
        (301, 600, 3, 1, "create", day(40), day(40), stop_tags, *point(0, 60)),
        (302, 600, 3, 2, "modify", day(41), day(99), stop_tags, *point(0, 90)),
        (303, 600, 3, 3, "modify", day(95), day(95), stop_tags, *point(0, 7000)),
    ]


def _districts() -> list[tuple]:
    def make_ring(*vertices: tuple) -> list[tuple]:
        return [(X0 + east, Y0 + north) for east, north in vertices]

    return [
        (1, 1, "Centre", make_ring((0, 0), (500, 0), (500, 500), (0, 500), (0, 0))),
        (2, 1, "Centre", make_ring((500, 0), (500, 1000), (1500, 0))),
        (3, 1, None, make_ring((0, 0), (1000, 1000), (1000, 0), (0, 1000))),
        (4, 2, "Flat", make_ring((0, 100), (500, 100), (1000, 100))),
        (5, 1, "No outline", None),
        (6, 1, "Too short", make_ring((0, 0), (1000, 1000))),
        (7, 1, "Null vertex", [*make_ring((0, 0), (1000, 0), (1000, 1000)), None]),
        (8, 1, "Endless", make_ring((0, 0), (1000, 0), (math.inf, 1000))),
        (9, 1, "Not a number", make_ring((0, 0), (1000, 0), (1000, math.nan))),
        (10, 4, "Vast", [(-9e6, -9e6), (9e6, -9e6), (0.0, 9e6)]),
        (11, 5, "Unbuilt", make_ring((0, 0), (500, 0), (500, 500))),
    ]


def _street_network(rng: random.Random) -> dict[str, list[tuple]]:
    coords = {
        10 * column + row: (160 * column + row, 140 * row - column)
        for column in range(8)
        for row in range(8)
    }
    coords |= {
        100: (2500, 0),
        101: (2600, 0),
        102: (50, 50),
        103: coords[11],
        200: (0, 9),
        201: (300, 9),
    }
    coords |= {202: (700, 9), 203: (900, 9)}
    nodes = [(node, 2 if node >= 200 else 1, *at(*xy)) for node, xy in coords.items()]

    pairs = [
        (a, a + step)
        for a in range(80)
        for step in (1, 10)
        if {a, a + step} <= coords.keys()
    ]
    pairs = rng.sample(pairs, 85) + [
        (100, 101),
        (103, 12),
        (0, 0),
        (0, 200),
        (0, 999),
        (200, 201),
        (202, 203),
    ]
    edges, edge_ids = [], count(1)
    for way_id, (a, b) in enumerate(pairs):
        start, end = coords[a], coords.get(b, (5, 500))
        straight = [at(*start), at(*end)]
        bent = [at(*start), at(start[0] + 31, end[1] + 17), at(*end)]
        lines = [rng.choice((straight, straight, bent))]
        if way_id % 4 == 0:
            lines.append(
                rng.choice(
                    (
                        bent,
                        None,
                        [],
                        [at(*start)],
                        [at(*start), None],
                        [at(*end), at(*end)],
                    )
                )
            )
        road_attrs = (
            rng.choice(("residential", "primary", "['a', 'b']", "unknown", None)),
            None,
            way_id % 3 == 0,
        )
        edge_attrs = (way_id, *road_attrs, rng.choice((None, "2")), rng.choice(WIDTHS))
        for line in lines:
            edges.append(
                (next(edge_ids), 2 if a >= 200 else 1, a, b, *edge_attrs, line)
            )
            if way_id % 3:
                edges.append(
                    (
                        next(edge_ids),
                        2 if a >= 200 else 1,
                        b,
                        a,
                        *edge_attrs,
                        line and line[::-1],
                    )
                )
    return {"street_nodes": nodes, "street_edges": edges}


def _flat_tables(rng: random.Random) -> dict[str, list[tuple]]:
    origins = {
        1: (X0, Y0),
        2: (X0, Y0),
        3: (X0, Y0),
        4: (-600.0, -600.0),
        6: (0.0, 0.0),
        9: (X0, Y0),
    }

    def sample_points(counts_by_city: dict[int, int]) -> list[tuple]:
        """Sample points on a 20 m grid so that ties and distances of exactly 100, 500 and 1000 m are common."""
        return [
            (
                city,
                origins[city][0] + rng.randrange(0, 1300, 20),
                origins[city][1] + rng.randrange(0, 1300, 20),
            )
            for city, num_points in counts_by_city.items()
            for _ in range(num_points)
        ]

    stops = (
        sample_points({1: 25, 2: 3, 4: 8, 6: 4, 9: 1})
        + [(1, X0 + 200, Y0 + 200)] * 5
        + [(1, X0 - 500, Y0)]
    )
    stops += [(6, 2000.0 + 100 * n, 0.0) for n in range(6)]
    green = sample_points({1: 15, 4: 5, 6: 1}) + [(1, X0 - 500, Y0)] * 2
    outlier_offsets = (
        -600,
        -1000,
        -1100,
        -1500,
        -1501,
        -5500,
        -5500.5,
        -20_000,
        -900_000,
    )
    buildings = (
        sample_points({1: 250, 2: 40, 3: 20, 4: 120, 9: 1})
        + [(1, X0 + 260, Y0 + 280)] * 12
    )
    buildings += [(1, X0 + east, Y0) for east in outlier_offsets] + [
        (1, X0 + 2550, Y0 + 20)
    ]
    # Cities 2 and 3 have no known years: city 2 uses null, NaN or 0, and city 3 only null or NaN.
    years = {2: YEARS[:3], 3: YEARS[:2]}
    building_areas = (0.0, 80.5, 300.0)
    green_areas = (0.0, 250.25, 10_000.0, 3e6)
    return {
        "buildings": [
            (
                f"building_{n}",
                city,
                x,
                y,
                rng.choice(building_areas),
                rng.choice(years.get(city, YEARS)),
            )
            for n, (city, x, y) in enumerate(buildings)
        ],
        "transport_stops": [
            (f"stop_{n}", city, rng.choice(MODES), x, y)
            for n, (city, x, y) in enumerate(stops)
        ],
        "green_spaces": [
            (f"green_{n}", city, rng.choice(green_areas), *xy)
            for n, (city, *xy) in enumerate(green)
        ],
        "streets": [
            ("street_0", 1, 120.0, 5.0),
            ("street_1", 1, 80.0, 7.5),
            ("street_2", 2, 0.0, 5.0),
        ],
    }
