"""Small test cases with hand-computed expected results, independent of the jobs' reference SQL."""

import math
from itertools import product

import pytest

from cityreach.catalog import get_all_jobs
from cityreach.plans.edits.trend import monthly_transit_trend, build_search_intervals
from cityreach.plans.ingest.geometry import overlapping_footprints
from cityreach.plans.streets.layout import street_layout
from cityreach.plans.transit.hot_spots import transit_hot_spots
from cityreach.plans.transit.stops import stop_source_agreement
from tests.odd_tables import X0, Y0, at, day, point, polygon
from tests.support import assert_same_rows, frame, started_jobs, write_tables

BUS = {"highway": "bus_stop"}
HOUSE = {"building": "yes"}

# One west-east road. Two stops are co-located between buildings "a" and "b"; "far" is outside every search radius.
ROAD_TABLES = {
    "cities": [(1, "Road", None), (2, "Void", None)],
    "buildings": [
        ("a", 1, 0, 0, 100, 1899),
        ("b", 1, 600, 0, 300, None),
        ("far", 1, 9000, 0, 50, 2000),
    ],
    "transport_stops": [
        ("s1", 1, "bus", 100, 0),
        ("s2", 1, "tram", 100, 0),
        ("s3", 1, "bus", 650, 0),
    ],
    "green_spaces": [("garden", 1, 400, 100, 0), ("wood", 1, 20_000, 1600, 0)],
    "streets": [("road", 1, 200, 4)],
}
ROAD_EXPECTED = {
    "transport_access": [("a", 1, 100, 2), ("b", 1, 50, 1)],
    "green_access": [("a", 1, 100, 400), ("b", 1, 500, 400)],
    "nearest_stops_ranked": [
        ("a", 1, 1, "s1", "bus", 100),
        ("a", 2, 1, "s2", "tram", 100),
        ("a", 3, 1, "s3", "bus", 650),
        ("b", 1, 1, "s3", "bus", 50),
        ("b", 2, 1, "s1", "bus", 500),
        ("b", 3, 1, "s2", "tram", 500),
    ],
    "nearest_stop_by_mode": [
        ("a", 1, 100, None, 100, None),
        ("b", 1, 50, None, 500, None),
        ("far", 1, *[None] * 4),
    ],
    "unserved_buildings": [("far", 1, 50, "too_far", "s3", 8350)],
    "stop_catchments": [
        ("s1", 1, "bus", 1, 100, 100, 100),
        ("s2", 1, "tram", 0, 0, None, None),
        ("s3", 1, "bus", 1, 300, 50, 50),
    ],
    "stop_closure_impact": [
        ("s1", 1, 0, 1, 0, 0),
        ("s2", 1, 0, 1, 0, 0),
        ("s3", 1, 1, 1, 0, 450),
    ],
    "stop_reach_counts": [
        ("a", 1, 2, 2, 3, 2, 850 / 3),
        ("b", 1, 1, 3, 3, 2, 350),
        ("far", 1, 0, 0, 0, 0, None),
    ],
    "mode_distribution": [(1, "bus", 2, 200 / 3), (1, "tram", 1, 100 / 3)],
    "nearest_green_by_size": [
        ("a", 0, 1, "garden", 400, 100),
        ("a", 10_000, 1, None, None, None),
        ("b", 0, 1, "garden", 400, 500),
        ("b", 10_000, 1, "wood", 20_000, 1000),
        ("far", 0, 1, None, None, None),
        ("far", 10_000, 1, None, None, None),
    ],
    "green_share_per_building": [("a", 1, 1, 200), ("b", 1, 1, 200), ("far", 1, 0, 0)],
    "green_within_radius": [
        ("a", "garden", 1, 400, 100, True),
        ("b", "garden", 1, 400, 500, True),
        ("b", "wood", 1, 20_000, 1000, False),
    ],
    "building_access_ranks": [("b", 1, 50, 1, 1, 1), ("a", 1, 100, 2, 2, 3)],
    "age_distribution": [(1, "1850-1899", 1, 50, 1), (1, "Unknown", 1, 50, 2)],
    "city_metrics": [
        (1, 2, 200, 75, 100, 20_400, 0, 100, 0.5, 50, 1899, 1899, 1899, 1899)
    ],
    "run_summary": [
        (1, "Road", "complete", 3, 2, 3, 2, 75, 100, 100, 0.5),
        (2, "Void", "no_buildings", 0, 0, 0, 0, *[None] * 4),
    ],
    "analyze_with_missing_sources": [
        ("transport_stops", 1, 3, None, 0, 20_400, 0, 200 / 3, 450 / 800),
        ("green_spaces", 1, 2, 75, 100, 0, 0, 0, 0.5),
        ("streets", 1, 2, 75, 100, 20_400, 0, 100, 0),
    ],
    "transit_coverage_curve": [
        (1, radius, 3, 2, 400, 200 / 3)
        for radius in (*range(100, 700, 100), 1000, 5000)
    ],
    "access_by_age_period": [
        (1, "1850-1899", 1, 100, 100, 100, 100, 100),
        (1, "Unknown", 1, 300, 50, 500, 100, 100),
    ],
    "access_inequality": [
        (1, "nearest_distance", 2, 75, 50, 50, 100, 1 / 6),
        (1, "nearby_green_area", 2, 400, 400, 400, 400, 0),
    ],
    "access_grid_pyramid": [
        (1, 250, 0, 0, 1, 100, 100, 1899, 1, 1),
        (1, 250, 2, 0, 1, 300, 50, None, 1, 1),
        *((1, size, 0, 0, 2, 400, 75, 1899, 2, 2) for size in (1000, 4000, 16_000)),
    ],
    "city_comparison": [
        (1, "avg_transport_distance", "Road", 75, 1, 1),
        (1, "transit_accessibility_pct", "Road", 100, 1, 1),
        (1, "green_accessibility_pct", "Road", 100, 1, 1),
        (1, "green_space_ratio", "Road", 0, 1, 1),
        (1, "building_to_street_ratio", "Road", 0.5, 1, 1),
        (1, "median_building_year", "Road", 1899, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    jobs = get_all_jobs()
    data_dir = write_tables(tmp_path_factory.mktemp("road"), **ROAD_TABLES)
    with started_jobs(
        request, lambda name: frame(jobs[name](spark, data_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", ROAD_EXPECTED)
def test_job_on_single_road_dataset(results, name):
    assert_same_rows(results[name].result(), ROAD_EXPECTED[name])


def test_detects_injected_hot_spot_and_none_in_uniform_city(spark, make_tables):
    buildings, stops = [], []
    for city, column, row in product((1, 2), range(12), range(12)):
        x = X0 + 250 * column + 100.1
        y = Y0 + 250 * row + 100.3
        record_id = f"{city}-{column}-{row}"
        is_hot_spot = city == 2 and 4 <= column <= 6 and 4 <= row <= 6
        distance = 100 if is_hot_spot else 32.93
        angle = column + 0.37 * row
        buildings.append((record_id, city, x, y, 1.0, None))
        stops.append(
            (
                record_id,
                city,
                "bus",
                x + distance * math.cos(angle),
                y + distance * math.sin(angle),
            )
        )
    actual = frame(
        transit_hot_spots(
            spark, make_tables(buildings=buildings, transport_stops=stops)
        )
    )
    uniform_city = actual.query("city_id == 1")
    hot_spot_city = actual.query("city_id == 2")
    assert (
        len(uniform_city) == 144
        and uniform_city.z_score.isna().all()
        and set(uniform_city.stops_are) == {"ordinary"}
    )
    # A neighbourhood containing exactly the outlier cells has a z-score of sqrt(n - 1), for a city of n cells.
    peak = hot_spot_city.loc[hot_spot_city.z_score.idxmax()]
    assert (peak.cell_x, peak.cell_y, peak.stops_are) == (
        X0 / 250 + 5,
        Y0 / 250 + 5,
        "far",
    )
    assert peak.z_score == pytest.approx(math.sqrt(143))


def test_grid_order_is_one_for_square_grid_and_zero_for_radial_layout(
    spark, make_tables
):
    def make_edge(city, bearing):
        end = at(
            100 * math.sin(math.radians(bearing)), 100 * math.cos(math.radians(bearing))
        )
        return (
            1000 * city + bearing,
            city,
            1,
            2,
            1,
            None,
            None,
            False,
            None,
            None,
            [at(0, 0), end],
        )

    edges = [
        *(make_edge(1, bearing) for bearing in (0, 90, 180, 270)),
        *(make_edge(2, bearing) for bearing in range(0, 180, 10)),
    ]
    actual = dict(
        street_layout(spark, make_tables(street_edges=edges))
        .select("city_id", "grid_order")
        .collect()
    )
    assert actual == pytest.approx({1: 1, 2: 0}, abs=1e-5)


def test_stop_matching_tolerance_is_inclusive(spark, make_tables):
    mapped = [(city, city, 1, BUS, None, *point(0, 0)) for city in (1, 2, 3)]
    listed = [
        ("on", 1, "bus", X0 + 100, Y0),
        ("beyond", 2, "bus", X0 + 100.001, Y0),
        ("tram", 3, "tram", X0, Y0),
    ]
    expected = [
        (1, "bus", 1, 1, 1, 1, 100.0),
        (2, "bus", 1, 0, 1, 0, 0.0),
        (3, "bus", 1, 0, 0, 0, 0.0),
        (3, "tram", 0, 0, 1, 0, 0.0),
    ]
    assert_same_rows(
        stop_source_agreement(
            spark, make_tables(map_features=mapped, transport_stops=listed)
        ),
        expected,
    )


def test_containment_is_mutual_for_duplicate_footprints_but_not_nested_ones(
    spark, make_tables
):
    shapes = {
        1: polygon(0, 0),
        2: polygon(0, 0),
        3: polygon(1, 1, 3),
        4: polygon(50, 0),
    }
    data_dir = make_tables(
        map_features=[
            (feature_id, 1, 1, HOUSE, None, *shape)
            for feature_id, shape in shapes.items()
        ]
        * 2
    )
    actual = overlapping_footprints(spark, data_dir).select(
        "feature_id", "host_id", "mutual"
    )
    assert_same_rows(actual, [(1, 2, True), (2, 1, True), (3, 1, False), (3, 2, False)])


def test_monthly_trend_reflects_stop_creation_and_deletion(spark, make_tables):
    houses = [
        (1, 1, 1, HOUSE, None, *point(0, 0)),
        (2, 1, 1, HOUSE, None, *point(9000, 0)),
    ]
    edits = [
        (1, 9, 1, 1, "create", day(0), day(0), BUS, *point(0, 0)),
        (2, 3, 1, 1, "create", day(40), day(40), HOUSE, *point(500, 0)),
        (3, 9, 1, 2, "delete", day(100), day(100), None, None, None),
    ]
    actual = monthly_transit_trend(
        spark, make_tables(map_features=houses, feature_edits=edits)
    )
    actual = actual.selectExpr(
        "month(month_start)",
        "total_buildings",
        "stop_count",
        "transit_accessibility_pct",
    )
    assert_same_rows(actual, [(1, 1, 1, 100.0), (2, 2, 1, 50.0), (4, 3, 0, 0.0)])


def test_search_intervals_split_only_for_buildings_near_changed_stop(spark):
    interval_ddl = "since int, until int"
    houses = [(1, 1, 0.0, 0.0, 0, 120), (1, 2, 2000.0, 0.0, 0, 120)]
    houses = spark.createDataFrame(
        houses,
        f"city_id long, feature_id long, bldg_x double, bldg_y double, {interval_ddl}",
    )
    stops = [(1, 50.0, 0.0, 0, 120), (1, 1500.0, 0.0, 30, 70)]
    stops = spark.createDataFrame(
        stops, f"city_id long, stop_x double, stop_y double, {interval_ddl}"
    )
    actual = build_search_intervals(houses, stops, 120).select(
        "feature_id", "month", "until"
    )
    assert_same_rows(actual, [(1, 0, 120), (2, 0, 30), (2, 30, 70), (2, 70, 120)])
