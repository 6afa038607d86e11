"""Tests for column expressions and per-geometry measurements against known values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, struct

from cityreach.functions.dates import utc_date, utc_month
from cityreach.functions.geometry import geometry_status, line_length, vertex_count
from cityreach.functions.numbers import (
    finite_or_null,
    parse_unsigned_decimal,
    safe_divide,
)
from cityreach.functions.projection import (
    project_point,
    scale_factor,
    unproject_point,
    to_web_mercator_pixel,
)
from cityreach.functions.tags import resolve_tags, tags_from_columns
from cityreach.functions.years import (
    age_period,
    extract_construction_year,
    year_in_text,
)
from cityreach.operators.shapes import measure_shapes
from cityreach.sources.schemas import SHAPES
from tests.support import assert_same_rows


def evaluate(spark, column, data_type, values):
    """Evaluate a column expression for each input value, exposed as column ``v``."""
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"v {data_type}")
        .select(column)
        .collect()
    ]


def assert_column_cases(spark, column, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column, data_type, cases))) == cases


def test_year_in_text(spark):
    valid_texts = (
        "1931",
        " 1931 ",
        "01931",
        "+1931",
        "c. 1931",
        "1931; rebuilt 1950",
        "1931-05-01",
        "12345 or 1931",
    )
    invalid_texts = (
        None,
        "",
        "950",
        "-1931",
        "2150",
        "2026",
        "1930s",
        "x1931",
        "_1931",
        "é1931",
        "2099; 1931",
        "١٩٣١",
    )
    cases = (
        dict.fromkeys(valid_texts, 1931)
        | dict.fromkeys(invalid_texts)
        | {"1000": 1000, "2025": 2025, "9" * 30: None}
    )
    assert_column_cases(spark, year_in_text(col("v")), "string", cases)
    assert_column_cases(
        spark,
        year_in_text(col("v"), as_of_year=2030),
        "string",
        {"2030": 2030, "2031": None},
    )


def test_construction_year_falls_back_to_next_tag(spark):
    tags = [
        {"built": "1800", "start_date": "1900"},
        {"start_date": "soon", "year": "1950"},
        {"name": "1900"},
        None,
    ]
    years_df = spark.createDataFrame(
        [(value,) for value in tags], "tags map<string, string>"
    ).select(extract_construction_year())
    assert [row[0] for row in years_df.collect()] == [1900, 1950, None, None]


def test_age_period_boundaries(spark):
    cases = dict.fromkeys((None, math.nan, 0.0), "Unknown") | {
        1799.0: "Pre-1800",
        2010.0: "2010-present",
    }
    for period in (
        "1800-1849",
        "1850-1899",
        "1900-1944",
        "1945-1969",
        "1970-1989",
        "1990-1999",
        "2000-2009",
    ):
        cases |= dict.fromkeys(map(float, period.split("-")), period)
    assert_column_cases(spark, age_period("v"), "double", cases)


def test_parse_unsigned_decimal(spark):
    invalid_texts = (
        None,
        "",
        ".",
        "1.2.3",
        "7 m",
        "-3",
        "+3",
        "3,5",
        "1e2",
        " 4",
        "4\n",
        "['4', '6']",
        "٣",
    )
    cases = {"3.5": 3.5, "3.": 3.0, ".5": 0.5, "08": 8.0, "0": 0.0} | dict.fromkeys(
        invalid_texts
    )
    assert_column_cases(spark, parse_unsigned_decimal("v"), "string", cases)


def test_numeric_helpers_replace_non_finite_values(spark):
    assert_column_cases(
        spark,
        finite_or_null("v"),
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )
    division_cases = {
        (1.0, 4.0): 0.25,
        (1.0, 0.0): 0.0,
        (None, 1.0): 0.0,
        (1.0, None): 0.0,
        (1e300, 1e-300): 0.0,
    }
    assert_column_cases(
        spark, safe_divide("v.a", "v.b"), "struct<a: double, b: double>", division_cases
    )


def test_resolve_tags_parses_text(spark):
    # The malformed and code-like strings are synthetic test data.
    cases = {
        '{"a": "1", "b": ""}': {"a": "1", "b": ""},
        "{'a': \"it's\"}": {"a": "it's"},
        '{"a": "1", "b": "2", "a": "3"}': {"b": "2", "a": "3"},
        '{"a": "caf\\u00e9\\n", "b": null}': {"a": "café\n", "b": None},
        '{"note": "' + "x\\\\" * 20_000 + '"}': {"note": "x\\" * 20_000},
        " { } ": {},
    }
    cases |= dict.fromkeys(
        (
            None,
            "",
            '{"a": "1"',
            '{"a": "1"} + x',
            '[{"a": "1"}]',
            "dict(a='1')",
            '{"a": "1",}',
        )
    )
    df = spark.createDataFrame(
        [(None, text) for text in cases], "tags map<string, string>, tags_text string"
    )
    assert [row[0] for row in df.select(resolve_tags()).collect()] == list(
        cases.values()
    )


def test_resolve_tags_prefers_empty_map_over_text(spark):
    df = spark.createDataFrame(
        [({}, '{"a": "1"}')], "tags map<string, string>, tags_text string"
    )
    assert df.select(resolve_tags()).first()[0] == {}


def test_geometry_status_and_vertex_count(spark):
    valid_vertex = (180.0, -89.9)
    cases = [
        (None, "missing", 0),
        ([], "empty", 0),
        ([None, [[valid_vertex]]], "empty", 1),
        ([[[valid_vertex], []], [[None]]], "empty", 1),
        ([[[valid_vertex, None]]], "bad_vertex", 1),
        ([[[(None, 0.0)]]], "bad_vertex", 1),
        ([[[(0.0, math.nan)]]], "bad_vertex", 1),
        ([[[(0.0, 90.0)]]], "bad_vertex", 1),
        ([[[(-180.1, 0.0)]]], "bad_vertex", 1),
        ([[[valid_vertex], [valid_vertex]], [[valid_vertex]]], "usable", 3),
    ]
    actual = evaluate(
        spark,
        struct(geometry_status("v"), vertex_count("v")),
        SHAPES,
        [case[0] for case in cases],
    )
    assert actual == [case[1:] for case in cases]


def test_line_length(spark):
    lines = [None, [], [(1.0, 1.0)], [(0.0, 0.0), (3.0, 4.0), (3.0, 10.0)]]
    assert evaluate(
        spark, line_length("v"), "array<struct<x: double, y: double>>", lines
    ) == [None, 0, 0, 11]


def test_measure_shapes_matches_known_values(spark):
    def make_square(x, y, side):
        return [
            (x + dx * side, y + dy * side)
            for dx, dy in ((0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0))
        ]

    large_offset = 6_600_000.0
    shapes = [
        (
            "repeated and far out",
            "Polygon",
            [[make_square(large_offset, large_offset, 1)]],
        ),
        (
            "repeated and far out",
            "Polygon",
            [[make_square(large_offset, large_offset, 1)]],
        ),
        ("hole", "Polygon", [[make_square(0, 0, 4)[::-1], make_square(0, 0, 2)]]),
        (
            "two shapes",
            "MultiPolygon",
            [[make_square(0, 0, 2)], [make_square(10, 0, 2)[::-1]]],
        ),
        (
            "all hole",
            "Polygon",
            [[make_square(0.1, 0.1, 0.7), make_square(0.1, 0.1, 0.7)[::-1]]],
        ),
        ("line", "LineString", [[make_square(0, 0, 3)]]),
        ("untyped", None, [[make_square(0, 0, 2)]]),
    ]
    schema = "name string, geom_type string, shapes array<array<array<struct<x: double, y: double>>>>"
    expected = [
        ("repeated and far out", 1, 4, large_offset + 0.5, large_offset + 0.5),
        ("hole", 12, 24, 7 / 3, 7 / 3),
        ("two shapes", 8, 16, 6, 1),
        ("all hole", 0, 5.6, 0.45, 0.45),
        ("line", 0, 9, 2, 1.5),
        ("untyped", 0, 0, 1, 1),
    ]
    assert_same_rows(measure_shapes(spark.createDataFrame(shapes, schema)), expected)


def test_projection_maps_origin_and_round_trips(spark):
    points = [(3.0, 46.5), (-12.0, 37.0), (16.4, 48.2), (-179.0, -60.0), (180.0, 89.0)]
    projected = spark.createDataFrame(points, "lon double, lat double").select(
        *project_point("lon", "lat")
    )
    assert tuple(projected.first()) == pytest.approx((700_000, 6_600_000), abs=1e-6)
    for point, unprojected in zip(
        points, projected.select(*unproject_point("x", "y")).collect()
    ):
        assert tuple(unprojected) == pytest.approx(point, abs=1e-10)


def test_scale_factor_is_one_on_standard_parallels(spark):
    assert evaluate(
        spark, scale_factor("v"), "double", [44.0, 49.0, 46.5]
    ) == pytest.approx([1, 1, 0.999051], abs=1e-6)


def test_web_mercator_pixels_are_clamped_to_map_bounds(spark):
    cases = {(0.1, 0.1): [8, 7], (-180.0, 89.9): [0, 0], (180.0, -90.0): [15, 15]}
    assert_column_cases(
        spark,
        array(*to_web_mercator_pixel(col("v.lon"), col("v.lat"), 16)),
        "struct<lon: double, lat: double>",
        cases,
    )


def test_utc_dates_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2025, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    actual = evaluate(
        session, array(utc_date("v"), utc_month("v")), "timestamp", timestamps
    )
    assert actual == [
        [date(2025, 1, 31), date(2025, 1, 1)],
        [date(1969, 12, 31), date(1969, 12, 1)],
    ]


def test_tags_from_columns_builds_map_without_null_or_nan(spark):
    wide_df = spark.sql(
        "SELECT 'yes' AS building, 1931 AS `built.year`, double('NaN') AS height, NULL AS `addr:street`"
    )
    assert wide_df.select(tags_from_columns(*wide_df.columns)).first()[0] == {
        "building": "yes",
        "built.year": "1931",
    }
