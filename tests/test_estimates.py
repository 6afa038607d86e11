"""Test that sketches, sample estimates and area approximations stay within their documented error bounds."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from cityreach.functions.projection import FLATTENING, SEMI_MAJOR_AXIS, project_point
from cityreach.operators.cover import compute_polygon_coverage
from cityreach.plans.green.shapes import green_cover_dissolved
from cityreach.plans.ingest.tags import tag_profile_approx
from cityreach.plans.reports.areas import building_lon_lat
from cityreach.plans.reports.cities import median_year_approx, projection_distortion
from cityreach.plans.reports.distributions import (
    distance_quantiles_approx,
    sampled_access_estimate,
)
from cityreach.plans.transit.coverage import transit_cover_area
from tests.support import (
    assert_same_rows,
    distances,
    frame,
    positions,
    read_table,
    reference_sql_result,
)


def assert_rank_between(estimate, values, lower_pct, upper_pct):
    """Assert that the estimate matches an input value whose percentile rank is within the given bounds."""
    values = np.sort(values)
    allowed = values[
        max(len(values) * lower_pct // 100, 1)
        - 1 : math.ceil(len(values) * upper_pct / 100)
    ]
    assert np.isclose(allowed, estimate, rtol=1e-9).any()


def test_median_year(spark, data_dir):
    results = reference_sql_result(data_dir, "building_results")
    actual = frame(median_year_approx(spark, data_dir))
    assert sorted(actual.city_id) == sorted(set(results.city_id))
    for city in actual.itertuples():
        years = results.year_built[
            (results.city_id == city.city_id) & (results.year_built > 0)
        ]
        assert city.known_years == len(years)
        if len(years):
            assert_rank_between(city.median_year, years, 45, 55)
        else:
            assert math.isnan(city.median_year)


def test_legend_quantiles(spark, data_dir):
    measures = ["nearest_distance", "nearest_green_distance", "nearby_green_area"]
    values = (
        reference_sql_result(data_dir, "building_results")
        .melt("city_id", measures, "measure")
        .dropna()
    )
    expected = values.groupby(["city_id", "measure"]).value
    actual = (
        frame(distance_quantiles_approx(spark, data_dir))
        .sort_values("percentile")
        .groupby(["city_id", "measure"])
    )
    assert actual.groups.keys() == expected.groups.keys()
    for key, quantiles in actual:
        assert quantiles.percentile.tolist() == [20, 40, 60, 80, 95]
        assert quantiles.estimate.is_monotonic_increasing
        for row in quantiles.itertuples():
            assert row.value_count == len(expected.get_group(key))
            assert_rank_between(
                row.estimate,
                expected.get_group(key),
                row.percentile - 1,
                row.percentile + 1,
            )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_tag_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = (
        reference_sql_result(data_dir, "normalize_tags")
        .groupby(["city_id", "tag_key"])
        .tag_value
    )
    feature_counts = (
        read_table(data_dir, "map_features").groupby("city_id").feature_id.nunique()
    )
    actual = (
        frame(tag_profile_approx(spark, data_dir))
        .set_index(["city_id", "tag_key"])
        .sort_index()
    )
    assert actual.feature_count.to_dict() == values.size().to_dict()
    np.testing.assert_allclose(
        actual.coverage_pct, 100 * values.size().div(feature_counts, level="city_id")
    )
    assert (
        abs(actual.distinct_values - values.nunique())
        <= np.maximum(2, 0.05 * values.nunique())
    ).all()
    assert actual.distinct_values.between(1, actual.feature_count).all()


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_sampled_access(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stops = read_table(data_dir, "transport_stops")
    green = read_table(data_dir, "green_spaces").query("green_area > 0")
    buildings_by_city = read_table(data_dir, "buildings").groupby("city_id")
    actual = frame(sampled_access_estimate(spark, data_dir)).set_index("city_id")
    assert actual.building_count.to_dict() == buildings_by_city.size().to_dict()
    assert (
        actual.sample_size.to_dict()
        == buildings_by_city.size().clip(upper=2000).to_dict()
    )
    for city, buildings in buildings_by_city:
        coords = positions(buildings, "bldg")
        tolerance = 6 if len(buildings) > 2000 else 1e-9
        near_stop = (
            distances(coords, positions(stops[stops.city_id == city], "stop")) <= 100
        ).any(axis=1)
        near_green = (
            distances(coords, positions(green[green.city_id == city], "green")) <= 500
        ).any(axis=1)
        assert actual.transit_pct[city] == pytest.approx(
            100 * near_stop.mean(), abs=tolerance
        )
        assert actual.green_pct[city] == pytest.approx(
            100 * near_green.mean(), abs=tolerance
        )


def disc_union_area(centres, radius, samples=4000):
    """Estimate the union area by sampling each disc uniformly, weighting samples by 1 / number of covering discs."""
    angles = np.arange(samples) * math.pi * (3 - math.sqrt(5))
    offsets = (
        radius
        * np.sqrt((np.arange(samples) + 0.5) / samples)[:, None]
        * np.c_[np.cos(angles), np.sin(angles)]
    )
    weights = (
        np.mean(1 / (distances(centre + offsets, centres) <= radius).sum(axis=1))
        for centre in centres
    )
    return math.pi * radius**2 * sum(weights)


def test_transit_cover_area(spark, data_dir):
    stops_by_city = read_table(data_dir, "transport_stops").groupby("city_id")
    actual = frame(transit_cover_area(spark, data_dir))
    assert sorted(zip(actual.city_id, actual.radius)) == list(
        product(stops_by_city.groups, (100, 600))
    )
    for row in actual.itertuples():
        stops = stops_by_city.get_group(row.city_id)
        assert row.stop_count == len(stops)
        assert row.covered_area == pytest.approx(
            disc_union_area(positions(stops, "stop"), row.radius), rel=0.01
        )


def shape_contains(edges, points):
    """Return a mask of the points inside the exterior ring and outside all holes, using the even-odd rule."""
    x, y = points.T
    inside = np.zeros((edges.ring_no.max() + 1, len(points)), bool)
    for edge in edges[edges.y != edges.y2].itertuples():
        crossing_x = edge.x + (edge.x2 - edge.x) * (y - edge.y) / (edge.y2 - edge.y)
        inside[edge.ring_no] ^= ((edge.y > y) != (edge.y2 > y)) & (x < crossing_x)
    return inside[0] & ~inside[1:].any(axis=0)


def shape_union_area(shapes, samples=30_000):
    """Estimate the union area by sampling each bounding box uniformly, assigning overlaps to the earliest shape."""
    unit_points = np.c_[
        (np.arange(samples) + 0.5) / samples,
        np.arange(samples) * (math.sqrt(5) - 1) / 2 % 1,
    ]
    bboxes = [
        (edges[["x", "y"]].min().to_numpy(), edges[["x", "y"]].max().to_numpy())
        for edges in shapes
    ]
    area = 0.0
    for i, (low, high) in enumerate(bboxes):
        points = low + unit_points * (high - low)
        points = points[shape_contains(shapes[i], points)]
        for earlier_shape, (other_low, other_high) in zip(shapes[:i], bboxes):
            if (other_low <= high).all() and (low <= other_high).all():
                points = points[~shape_contains(earlier_shape, points)]
        area += np.prod(high - low) * len(points) / samples
    return area


def test_green_cover(spark, data_dir):
    green = reference_sql_result(data_dir, "prepare_green_spaces")
    edges = reference_sql_result(data_dir, "feature_segments").query("closed")
    edges = edges.merge(green[["city_id", "feature_id"]].drop_duplicates())
    actual = frame(green_cover_dissolved(spark, data_dir))
    assert_same_rows(
        actual.drop(columns="covered_area"),
        list(green.groupby("city_id").green_area.sum().items()),
    )
    for city in actual.itertuples():
        shapes = [
            shape
            for _, shape in edges[edges.city_id == city.city_id].groupby(
                ["feature_id", "shape_no"]
            )
        ]
        assert city.covered_area == pytest.approx(
            shape_union_area(shapes), rel=0.01, abs=500
        )


def test_lon_lat_projection_round_trip(spark, data_dir):
    actual = frame(
        building_lon_lat(spark, data_dir).select("*", *project_point("lon", "lat"))
    )
    buildings = read_table(data_dir, "buildings").rename(
        columns={"bldg_x": "x", "bldg_y": "y"}
    )
    columns = ["building_id", "city_id", "x", "y"]
    assert_same_rows(actual[columns], buildings[columns])
    assert (actual.tile_x == np.floor(16384 * (actual.lon + 180) / 360)).all()
    assert (
        actual.tile_y
        == np.floor(
            16384 * (1 - np.arcsinh(np.tan(np.radians(actual.lat))) / math.pi) / 2
        )
    ).all()


def test_distortion_matches_finite_difference_in_longitude(spark, data_dir):
    step = 0.001
    shifted_df = building_lon_lat(spark, data_dir).withColumn("lon", col("lon") + step)
    df = frame(shifted_df.select("*", *project_point("lon", "lat"))).merge(
        reference_sql_result(data_dir, "building_results")
    )
    lat = np.radians(df.lat)
    parallel_radius = (
        SEMI_MAJOR_AXIS
        * np.cos(lat)
        / np.sqrt(1 - FLATTENING * (2 - FLATTENING) * np.sin(lat) ** 2)
    )
    df["scale"] = np.hypot(df.x - df.bldg_x, df.y - df.bldg_y) / (
        parallel_radius * math.radians(step)
    )

    expected = []
    for city, city_df in df.groupby("city_id"):
        area = city_df.building_area
        distance = city_df.nearest_distance
        measures = (area, area / city_df.scale**2, distance, distance / city_df.scale)
        expected.append(
            (
                city,
                city_df.scale.min(),
                city_df.scale.max(),
                *(values.mean() for values in measures),
            )
        )
    assert_same_rows(projection_distortion(spark, data_dir), expected)


def test_coverage_error_bound_holds_for_rotated_strips_mixed_sizes_and_overlaps(spark):
    def make_rect(x, y, length, width, angle=0.0):
        cos, sin = math.cos(angle), math.sin(angle)
        corners = ((x, y), (x + length, y), (x + length, y + width), (x, y + width))
        return [
            [
                [
                    (7e5 + dx * cos - dy * sin, 66e5 + dx * sin + dy * cos)
                    for dx, dy in corners
                ]
            ]
        ]

    angles = (0, 0.2, 0.399, 0.4, 0.4001, 0.9, math.pi / 2, 0.4 + math.pi / 2)
    cases = [
        ([make_rect(0, 0, *size, angle)], math.prod(size))
        for size in ((2000, 5), (1000, 21))
        for angle in angles
    ]
    cases.append(([make_rect(0, 8 * n, 3000, 3, 0.4) for n in range(40)], 360_000))
    cases.append(
        (
            [
                make_rect(-9000, 0, 8000, 8000),
                *(make_rect(30 * n, 0, 9, 9) for n in range(50)),
            ],
            64_004_050,
        )
    )
    cases.append(([make_rect(n, 0, 2000, 41, 0.4) for n in range(30)], 2029 * 41))
    # Overlapping polygons inflate the summed area, implying a scanline spacing too coarse for the adjacent strip.
    cases.append(
        (
            [
                make_rect(0, -50, 9000, 3, 0.4),
                *(make_rect(n / 9, 0, 200, 200) for n in range(100)),
            ],
            69_200,
        )
    )
    rows = [
        (city, n, "Polygon", shapes)
        for city, case in enumerate(cases)
        for n, shapes in enumerate(case[0])
    ]
    schema = "city_id int, id int, geom_type string, shapes array<array<array<struct<x: double, y: double>>>>"
    actual = dict(
        compute_polygon_coverage(
            spark.createDataFrame(rows, schema), ["city_id"], "id", 0.01, 500.0
        ).collect()
    )
    assert actual == pytest.approx(
        {case: area for case, (_, area) in enumerate(cases)}, rel=0.01, abs=500
    )
