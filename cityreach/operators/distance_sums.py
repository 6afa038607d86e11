"""Exact aggregates over all sites within a large radius, where no point-site pair can be pruned."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cityreach.functions.geometry import cell_of, cells_near
from cityreach.operators.search import DISTANCE_TOLERANCE
from cityreach.operators.skew import find_hot_keys, lookup_table, salt, task_count
from cityreach.sources.scratch import materialize, materialize_with

_TILE_KEY = ["tile_x", "tile_y", "city_id"]
_PAIRS_PER_TASK = 500_000_000
_PAIRS_PER_BATCH = 30_000


def compute_distance_sums(
    points: DataFrame,
    sites: DataFrame,
    radii: Sequence[int],
    weights: dict[str, Column],
    block_size: int = 10_000,
) -> DataFrame:
    """Add ``within_<radius>`` to each distinct point: the number of sites in its city within each radius.

    Also adds ``total_distance`` and the sum of each named weight for the largest radius. All aggregates are doubles.

    A point can have thousands of sites in range, too many to emit one row per pair. Instead, each tile's points are
    cogrouped with the nearby sites, any side with more than ``block_size`` rows is salted, and each block is
    aggregated using a distance matrix.
    """
    max_radius = max(radii)
    tile_size = max_radius / 2
    margin = max_radius + DISTANCE_TOLERANCE
    site_locations = materialize(
        sites.groupBy("city_id", "site_x", "site_y").agg(
            count("*").alias("copies"),
            *(F.sum(column).alias(name) for name, column in weights.items()),
        )
    )
    left = points.withColumns(
        {"tile_x": cell_of("x", tile_size), "tile_y": cell_of("y", tile_size)}
    )
    right = site_locations.withColumns(
        {
            "tile_x": cells_near("site_x", margin, tile_size),
            "tile_y": cells_near("site_y", margin, tile_size),
        }
    )
    tile_counts, metrics = materialize_with(
        left.selectExpr(*_TILE_KEY, "1 AS points", "0 AS sites")
        .union(right.selectExpr(*_TILE_KEY, "0", "1"))
        .groupBy(*_TILE_KEY)
        .agg(F.sum("points").alias("points"), F.sum("sites").alias("sites")),
        points=expr("coalesce(max(points), 0)"),
        sites=expr("coalesce(max(sites), 0)"),
        pairs=expr("coalesce(sum(points * (sites + 100D)), 0)"),
    )

    right = right.join(
        lookup_table(tile_counts.filter("points > 0").select(*_TILE_KEY)), _TILE_KEY
    )
    block_key = list(_TILE_KEY)
    if metrics["points"] > block_size:
        left, right = salt(
            left,
            right,
            find_hot_keys(tile_counts, _TILE_KEY, "points", block_size),
            "point_part",
        )
        block_key.append("point_part")
    if metrics["sites"] > block_size:
        right, left = salt(
            right,
            left,
            find_hot_keys(tile_counts, _TILE_KEY, "sites", block_size),
            "site_part",
        )
        block_key.append("site_part")

    point_columns = points.columns
    weight_names = list(weights)
    sum_columns = [
        *(f"within_{radius}" for radius in radii),
        "total_distance",
        *weight_names,
    ]

    def aggregate_block(block_points: pa.Table, block_sites: pa.Table) -> pa.Table:
        sums = _compute_block_sums(block_points, block_sites, radii, weight_names)
        return pa.table(
            [*block_points.select(point_columns).columns, *sums],
            names=[*point_columns, *sum_columns],
        )

    num_partitions = task_count(points.sparkSession, metrics["pairs"], _PAIRS_PER_TASK)
    left, right = (
        df.repartition(num_partitions, *block_key).groupBy(*block_key)
        for df in (left, right)
    )
    schema = points.withColumns(
        {name: lit(None).cast("double") for name in sum_columns}
    ).schema
    block_sums = left.cogroup(right).applyInArrow(aggregate_block, schema)
    if "site_part" not in block_key:
        return block_sums
    return block_sums.groupBy(*point_columns).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _compute_block_sums(
    points: pa.Table, sites: pa.Table, radii: Sequence[int], weight_names: list[str]
) -> np.ndarray:
    """Return a matrix with one row per sum and one column per point, computed in batches that fit the CPU cache."""
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    site_x, site_y, site_counts, *site_weights = (
        sites[name].to_numpy().astype(float)
        for name in ("site_x", "site_y", "copies", *weight_names)
    )
    sums = np.zeros((len(radii) + 1 + len(weight_names), len(x)))
    batch_size = max(1, _PAIRS_PER_BATCH // max(1, len(site_counts)))
    for start in range(0, len(x), batch_size):
        batch = slice(start, start + batch_size)
        distances = np.sqrt(
            (x[batch, None] - site_x) ** 2 + (y[batch, None] - site_y) ** 2
        )
        in_range = (distances <= max(radii)).astype(float)
        sums[:, batch] = [
            *((distances <= radius) @ site_counts for radius in radii),
            (distances * in_range) @ site_counts,
            *(in_range @ weight for weight in site_weights),
        ]
    return sums
