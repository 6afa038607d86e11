"""Test jobs on raw map data for a synthetic village, laid out in exact metres so results can be computed by hand."""

import math

import pytest

from cityreach.catalog import get_all_jobs
from tests.odd_tables import X0, Y0, day
from tests.support import assert_same_rows, frame, started_jobs, write_tables

# Published Lambert-93 constants: cone exponent, scale constant, northing of the pole and ellipsoid eccentricity.
EXPONENT = 0.725607765053267
SCALE = 11_754_255.426096
POLE_Y = 12_655_612.049876
ECCENTRICITY = 0.0818191910428158


def offset_to_lon_lat(east: float, north: float) -> tuple[float, float]:
    """Convert an offset in metres from the Lambert-93 origin to (longitude, latitude) in degrees."""
    south_of_pole = POLE_Y - Y0 - north
    exp_isometric_lat = (SCALE / math.hypot(east, south_of_pole)) ** (1 / EXPONENT)
    latitude = 0.0
    for _ in range(10):
        ellipsoid_correction = math.exp(
            ECCENTRICITY * math.atanh(ECCENTRICITY * math.sin(latitude))
        )
        latitude = 2 * math.atan(exp_isometric_lat * ellipsoid_correction) - math.pi / 2
    return 3 + math.degrees(math.atan2(east, south_of_pole) / EXPONENT), math.degrees(
        latitude
    )


def open_square(east: float, north: float, side: float) -> list[tuple[float, float]]:
    return [
        offset_to_lon_lat(east + dx * side, north + dy * side) for dx, dy in CORNERS
    ]


def edge(
    edge_id: int, road_class: str | None, width: str | None, length: float | None
) -> tuple:
    line = length and [offset_to_lon_lat(0, 0), offset_to_lon_lat(length, 0)]
    return edge_id, 1, 1, 2, 1, road_class, None, False, None, width, line


CORNERS = ((0, 0), (1, 0), (1, 1), (0, 1))
DATES = {"start_date": "1930s", "year": "c. 1912", "built": "1931"}
# Feature 1 is a station polygon with a hole, 2 is a park matching both tag rules, and 3 is a path that ends in city 2.
VILLAGE_TABLES = {
    "cities": [
        (1, "Village", [[open_square(-10, -10, 300)]]),
        (2, "Next", [[open_square(-10, 350, 400)]]),
    ],
    "map_features": [
        (
            1,
            1,
            1,
            {"railway": "station"} | DATES,
            None,
            "Polygon",
            [[open_square(0, 0, 30), open_square(2, 2, 10)]],
        ),
        (
            2,
            1,
            3,
            {"landuse": "park", "leisure": "park"},
            None,
            "Polygon",
            [[open_square(100, 0, 50)]],
        ),
        (
            3,
            1,
            1,
            None,
            '{"year": "1930s"}',
            "LineString",
            [[[offset_to_lon_lat(0, 0), offset_to_lon_lat(300, 400)]]],
        ),
    ],
    "feature_edits": [
        (7, 2, 1, 2, "delete", day(1), day(1), None, None, None),
        (8, 3, 1, 2, "delete", day(5), day(9), None, None, None),
    ],
    "street_edges": [
        edge(1, "lane", "3", 100),
        edge(2, "lane", "7 m", 20),
        edge(3, None, "5", None),
    ],
}
VILLAGE_EXPECTED = {
    "project_lambert": [
        *(
            (
                1,
                feature_id,
                0,
                ring,
                vertex,
                X0 + east + dx * side,
                Y0 + north + dy * side,
            )
            for feature_id, ring, east, north, side in (
                (1, 0, 0, 0, 30),
                (1, 1, 2, 2, 10),
                (2, 0, 100, 0, 50),
            )
            for vertex, (dx, dy) in enumerate(CORNERS)
        ),
        (1, 3, 0, 0, 0, X0, Y0),
        (1, 3, 0, 0, 1, X0 + 300, Y0 + 400),
    ],
    # The hole shifts the station's centroid from 15 to (900 * 15 - 100 * 7) / 800.
    "feature_measures": [
        (1, 1, 800, 160, X0 + 16, Y0 + 16),
        (1, 2, 2500, 200, X0 + 125, Y0 + 25),
        (1, 3, 0, 500, X0 + 150, Y0 + 200),
    ],
    "prepare_stops": [(1, 1, "train", X0 + 16, Y0 + 16)],
    "parse_year": [("1930s", 2, None), ("c. 1912", 1, 1912), ("1931", 1, 1931)],
    "year_from_tags": [(1, 1, 3, "year", 1912, True), (1, 3, 1, None, None, False)],
    "clip_features_to_boundary": [
        (1, 1, True),
        (1, 2, True),
        (1, 3, True),
        (2, 3, False),
    ],
    "green_double_counting": [(1, 1, 1, 5000, 2500, 100)],
    "street_area_by_class": [
        (1, "lane", 2, 1, 120, 400, 100),
        (1, "unknown", 1, 0, 0, 0, 0),
    ],
    "feature_history": [
        (1, 1, 1, None, "snapshot", None, None, True),
        (1, 2, 3, None, "snapshot", None, None, True),
        (1, 3, 1, None, "snapshot", None, day(5), False),
        (1, 3, 2, 8, "delete", day(5), None, False),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    jobs = get_all_jobs()
    data_dir = write_tables(tmp_path_factory.mktemp("village"), **VILLAGE_TABLES)
    with started_jobs(
        request, lambda name: frame(jobs[name](spark, data_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", VILLAGE_EXPECTED)
def test_job_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), VILLAGE_EXPECTED[name])
