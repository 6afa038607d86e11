"""Compare spatial joins with brute-force results, using thresholds low enough to trigger every skew mitigation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from cityreach.operators.containment import points_in_polygons
from cityreach.operators.distance_sums import compute_distance_sums
from cityreach.operators.grid import GridConfig, grid_join
from cityreach.operators.proximity import (
    SiteLayer,
    close_pairs,
    nearest_sites,
    sites_within,
    summarize_nearby,
    with_nearest_site,
    with_nearest_site_unbounded,
    with_nearby_point_count,
)
from cityreach.operators.search import SearchSpec, to_segment_sites, with_bounding_boxes
from tests.support import assert_same_rows, distances

GRIDS = {
    "broadcast": GridConfig(),
    "shuffled": GridConfig(cell_size=37.0, broadcast_boxes=0),
    "cut and salted": GridConfig(max_cell_pairs=100, short_list=0, crowd=20),
    "dense": GridConfig(
        max_cell_pairs=500, short_list=8, crowd=60, dense_list=3, broadcast_boxes=0
    ),
}


@pytest.fixture(params=GRIDS)
def grid(request):
    return GRIDS[request.param]


def make_skewed_points(seed, group_size, columns):
    """Generate three equal groups of points: on a lattice around the origin, in a dense cluster, and co-located."""
    rng = np.random.default_rng(seed)
    coords = np.concatenate(
        [
            rng.integers(-40, 40, (group_size, 2)) * 25.0,
            rng.uniform(100, 110, (group_size, 2)),
            np.full((group_size, 2), 250.0),
        ]
    )
    return pd.DataFrame(
        dict(
            zip(
                columns,
                [
                    rng.permutation(3 * group_size),
                    rng.integers(1, 3, 3 * group_size),
                    *coords.T,
                ],
            )
        )
    )


POINTS = make_skewed_points(1, 150, ["id", "city_id", "x", "y"])
POINTS.loc[:4, "city_id"] = 3
SITES = make_skewed_points(2, 30, ["site", "city_id", "site_x", "site_y"])
PAIR = ["id", "site", "distance"]
PAIRS = POINTS.merge(SITES, on="city_id").eval(
    "distance = sqrt((x - site_x) ** 2 + (y - site_y) ** 2)"
)


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS).checkpoint()


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(SITES).checkpoint()


@pytest.mark.parametrize("join", [sites_within, close_pairs])
@pytest.mark.parametrize("radius", [0, 125, 5000])
def test_pairs_within_any_radius(points, sites, join, radius):
    assert_same_rows(
        join(points, sites, radius).select(*PAIR), PAIRS[PAIRS.distance <= radius][PAIR]
    )


def test_sites_within(points, sites, grid):
    assert_same_rows(
        sites_within(points, sites, 205, grid).select(*PAIR),
        PAIRS[PAIRS.distance <= 205][PAIR],
    )


@pytest.mark.parametrize("crowd", [1, 20])
def test_nearby_point_count_in_dense_and_sparse_cells(points, sites, crowd):
    counts = PAIRS.query("distance <= 205").groupby("site").size().rename("around")
    actual = with_nearby_point_count(
        sites, points, 205, "around", GridConfig(crowd=crowd)
    )
    assert_same_rows(
        actual.select(*SITES.columns, "around"), SITES.join(counts, on="site").fillna(0)
    )


def test_summarize_nearby(points, sites, grid):
    layers = {
        "all": SiteLayer(sites, reach=500, radius=250, weights={"total": col("site")}),
        "even": SiteLayer(sites.where("site % 2 = 0"), reach=125),
    }
    expected = POINTS.set_index("id").assign(
        all_distance=PAIRS.query("distance <= 500").groupby("id").distance.min(),
        total=PAIRS.query("distance <= 250").groupby("id").site.sum(),
        even_distance=PAIRS.query("distance <= 125 and site % 2 == 0")
        .groupby("id")
        .distance.min(),
    )
    assert_same_rows(
        summarize_nearby(points, layers, grid).select("id", *expected.columns),
        expected.reset_index(),
    )


def test_nearest_sites(points, sites, grid):
    expected = (
        PAIRS.query("distance <= 400")
        .sort_values(["distance", "site"])
        .groupby("id")
        .head(3)
    )
    by_point = expected.groupby("id")
    expected = expected.assign(
        rank=by_point.cumcount() + 1, next_distance=by_point.distance.shift(-1)
    )
    actual = nearest_sites(points, sites, "site", 400, 3, grid=grid)
    assert_same_rows(actual, expected.drop(columns=["site_x", "site_y"]))


def test_nearest_segment_with_near_ties(spark, points, grid):
    segment_vectors = np.random.default_rng(3).choice(
        [0.0, 0.0, 7.0, -60.0, 900.0], (len(SITES), 2)
    )
    segments = SITES.assign(run_x=segment_vectors[:, 0], run_y=segment_vectors[:, 1])
    pairs = (
        POINTS.merge(segments, on="city_id")
        .eval("dx = x - site_x")
        .eval("dy = y - site_y")
    )
    fraction = (
        pairs.eval("(dx * run_x + dy * run_y) / (run_x ** 2 + run_y ** 2)")
        .fillna(0)
        .clip(0, 1)
    )
    pairs["gap"] = np.hypot(
        pairs.dx - fraction * pairs.run_x, pairs.dy - fraction * pairs.run_y
    )
    pairs["distance"] = pairs.groupby("id").gap.transform("min")
    nearest = (
        pairs.query("gap <= distance + 0.3 and distance <= 111")
        .groupby("id")[["site", "distance"]]
        .min()
    )

    endpoints = (
        "site_x AS ax",
        "site_y AS ay",
        "site_x + run_x AS bx",
        "site_y + run_y AS by",
    )
    sites = to_segment_sites(
        spark.createDataFrame(segments).selectExpr("site", "city_id", *endpoints),
        "site",
        "city_id",
    )
    actual = with_nearest_site(points, sites, "site", 111, tolerance=0.3, grid=grid)
    assert_same_rows(actual, POINTS.join(nearest, on="id"))


def test_nearest_site_at_any_distance(points, sites):
    nearest = (
        PAIRS.sort_values(["distance", "site"])
        .groupby("id")[["site", "distance"]]
        .first()
    )
    actual = with_nearest_site_unbounded(points, sites, "site", first_reach=20)
    assert_same_rows(
        actual.select(*POINTS.columns, *nearest.columns), POINTS.join(nearest, on="id")
    )


@pytest.mark.parametrize("block_size", [10, 10_000])
def test_compute_distance_sums(points, sites, block_size):
    nearby_by_point = PAIRS.query("distance <= 500").groupby("id")
    expected = POINTS.set_index("id").assign(
        within_125=PAIRS.query("distance <= 125").groupby("id").size(),
        within_500=nearby_by_point.size(),
        total_distance=nearby_by_point.distance.sum(),
        weight=nearby_by_point.site.sum(),
    )
    actual = compute_distance_sums(
        points, sites, [125, 500], {"weight": col("site")}, block_size
    )
    assert_same_rows(actual, expected.fillna(0).reset_index())


def test_points_in_polygons(spark, points, grid):
    def make_box(low, high):
        return [(low, low), (high, low), (high, high), (low, high)]

    diamond = [(500.0, 0.0), (0.0, 500.0), (-500.0, 0.0), (0.0, -500.0), (500.0, 0.0)]
    polygons = spark.createDataFrame(
        [
            (1, "diamond", [[diamond[::-1]]]),
            (
                2,
                "frame and island",
                [
                    [make_box(-750.0, 750.0), make_box(-250.0, 250.0)],
                    [make_box(103.0, 107.0)],
                ],
            ),
        ],
        "city_id bigint, name string, shapes array<array<array<struct<x: double, y: double>>>>",
    )
    max_abs_coord = POINTS[["x", "y"]].abs().max(axis=1)
    on_island = POINTS.x.between(103, 107) & POINTS.y.between(103, 107)
    expected = pd.concat(
        [
            POINTS.query("city_id == 1 and abs(x) + abs(y) <= 500").assign(
                name="diamond"
            ),
            POINTS[
                (POINTS.city_id == 2) & (max_abs_coord.between(250, 750) | on_island)
            ].assign(name="frame and island"),
        ]
    )
    assert_same_rows(points_in_polygons(points, polygons, grid), expected)


def test_colocated_points_are_spread_across_partitions(spark, sites):
    skewed_points = (
        spark.range(4000)
        .selectExpr("id", "1L AS city_id", "5D AS x", "5D AS y")
        .checkpoint()
    )
    actual = summarize_nearby(
        skewed_points, {"site": SiteLayer(sites, reach=5000)}, GridConfig(crowd=100)
    )
    partitions = (
        actual.groupBy(spark_partition_id())
        .agg(count("*").alias("points"), F.max("site_distance"))
        .collect()
    )
    assert max(row.points for row in partitions) < 2000
    assert {row[2] for row in partitions} == {
        distances([5, 5], SITES.query("city_id == 1")[["site_x", "site_y"]]).min()
    }


def test_dense_points_and_sites_do_not_cause_join_explosion(spark):
    points = spark.range(5000).selectExpr(
        "id", "1L AS city_id", "120 * rand(1) AS x", "120 * rand(2) AS y"
    )
    sites = spark.range(2000).selectExpr(
        "1L AS city_id", "120 * rand(3) AS site_x", "120 * rand(4) AS site_y"
    )
    sites = sites.selectExpr("*", "5000D AS reach", "100D AS radius", "1L AS weight")
    pairs, _ = SearchSpec(
        sites.checkpoint(), GridConfig(), combine={"weight": F.sum}
    ).pairs(points.checkpoint())
    row_count, total_weight = pairs.agg(count("*"), F.sum("weight")).first()
    assert total_weight > 5000 * 2000 * 0.8
    assert row_count < total_weight / 20


def count_shuffled_rows(df, column):
    """Execute the query and return the total rows written by shuffles whose schema includes the column."""

    def count_in_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_plan(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_plan(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_plan(df._jdf.queryExecution().executedPlan())


def test_boxes_outnumbering_cells_are_not_replicated_or_shuffled_for_hot_cell(spark):
    skewed_points = (
        spark.range(200)
        .selectExpr("id", "1L AS city_id", "id / 2 AS x", "5D AS y")
        .checkpoint()
    )
    sites = spark.range(900).selectExpr(
        "1L AS city_id", "id % 30 * 200D AS site_x", "id DIV 30 * 200D AS site_y"
    )
    shuffled_row_counts = []

    def select_candidates(cells, box_index):
        candidates = box_index.around(cells).select(*box_index.filed.columns)
        shuffled_row_counts.append(count_shuffled_rows(candidates, "site_x"))
        return candidates

    grid = GridConfig(
        cell_size=160.0, max_cell_pairs=1000, short_list=900, broadcast_boxes=0
    )
    grid_join(
        skewed_points, with_bounding_boxes(sites, lit(1000.0)), select_candidates, grid
    )
    assert shuffled_row_counts == [0, 900]


@pytest.fixture(scope="module")
def outnumbered(spark):
    """Return sparse points around the origin, ten times as many sites in a smaller extent, and all point-site pairs."""
    rng = np.random.default_rng(4)
    points = pd.DataFrame(
        rng.uniform(-3500, 3500, (150, 2)), columns=["x", "y"]
    ).assign(id=range(150), city_id=1)
    sites = pd.DataFrame(
        rng.uniform(-2400, 2400, (1500, 2)), columns=["site_x", "site_y"]
    )
    sites = sites.assign(
        site=range(1500), city_id=1, run=rng.choice([0.0, 30.0, -500.0, 2500.0], 1500)
    )
    sites.loc[:2, "run"] = 7000.0
    pairs = (
        points.merge(sites, on="city_id")
        .eval("dx = x - site_x")
        .eval("dy = y - site_y")
    )
    return (
        spark.createDataFrame(points).checkpoint(),
        spark.createDataFrame(sites).checkpoint(),
        pairs,
    )


def test_finds_nearest_of_many_segments_regardless_of_midpoint_distance(outnumbered):
    points, sites, pairs = outnumbered
    fraction = (pairs.dx / pairs.run).clip(0, 1)
    pairs = pairs.assign(distance=np.hypot(pairs.dx - fraction * pairs.run, pairs.dy))
    expected = (
        pairs.query("distance <= 1000").sort_values("distance").groupby("id").head(1)
    )

    segments = sites.selectExpr(
        "site",
        "city_id",
        "site_x AS ax",
        "site_y AS ay",
        "site_x + run AS bx",
        "site_y AS by",
    )
    grid = GridConfig(cell_size=160.0, broadcast_boxes=0)
    actual = with_nearest_site(
        points, to_segment_sites(segments, "site", "city_id"), "site", 1000, grid=grid
    )
    assert_same_rows(actual.where("site IS NOT NULL").select(*PAIR), expected[PAIR])


def test_sums_all_sites_within_radius_when_sites_outnumber_points(outnumbered):
    points, sites, pairs = outnumbered
    nearby_by_point = (
        pairs.assign(distance=np.hypot(pairs.dx, pairs.dy))
        .query("distance <= 1000")
        .groupby("id")
    )
    expected = nearby_by_point.agg(
        all_distance=("distance", "min"), total=("site", "sum")
    ).reset_index()
    layers = {
        "all": SiteLayer(sites, reach=1000, radius=1000, weights={"total": col("site")})
    }
    actual = summarize_nearby(
        points, layers, GridConfig(cell_size=160.0, broadcast_boxes=0)
    )
    assert_same_rows(
        actual.where("total IS NOT NULL").select(*expected.columns), expected
    )
