"""Convex hulls of very large groups of points."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, spark_partition_id

_TASKS_PER_MERGE = 100
_EXTENT_COLUMNS = ("min_x", "max_x", "min_y", "max_y", "hull_area")


def compute_hull_extents(points: DataFrame, key: str) -> DataFrame:
    """Compute the number of ``points``, bounding box (``min_x`` to ``max_y``) and ``hull_area`` for each ``key``.

    The hull of a union equals the hull of its subsets' hull vertices. Each batch is reduced to its hull vertices
    before the shuffle, and these are merged in two stages, so a task receives only a few dozen points per input batch.
    """

    def compute_partial_hulls(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat(
                _find_hull_vertices(group) for _, group in batch.groupby(key)
            )

    def compute_extent(group: pd.DataFrame) -> pd.DataFrame:
        hull = _find_hull_vertices(group)
        x, y = hull["x"].to_numpy(), hull["y"].to_numpy()
        dx, dy = x - x[0], y - y[0]
        area = abs(np.sum(dx[:-1] * dy[1:] - dx[1:] * dy[:-1])) / 2
        return (
            hull[[key, "points"]]
            .head(1)
            .assign(
                **dict(zip(_EXTENT_COLUMNS, (x.min(), x.max(), y.min(), y.max(), area)))
            )
        )

    sorted_points = points.selectExpr(
        key, "x", "y", "1L AS points"
    ).sortWithinPartitions(key)
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE)
    partial_hulls = sorted_points.mapInPandas(
        compute_partial_hulls, sorted_points.schema
    ).withColumn("bundle", merge_group)
    merged_hulls = partial_hulls.groupBy(key, "bundle").applyInPandas(
        _find_hull_vertices, partial_hulls.schema
    )
    schema = sorted_points.select(
        key,
        "points",
        *(lit(None).cast("double").alias(name) for name in _EXTENT_COLUMNS),
    ).schema
    return merged_hulls.groupBy(key).applyInPandas(compute_extent, schema)


def _find_hull_vertices(group: pd.DataFrame) -> pd.DataFrame:
    """Return the hull vertices in boundary order (Quickhull). The first row holds the group's total ``points``."""
    x = group["x"].to_numpy()
    y = group["y"].to_numpy()
    sorted_indices = np.lexsort((y, x))
    leftmost = sorted_indices[0]
    rightmost = sorted_indices[-1]
    vertices = []
    stack = [
        (rightmost, leftmost, sorted_indices),
        (leftmost, rightmost, sorted_indices),
    ]
    while stack:
        start, end, candidates = stack.pop()
        cross_product = (x[end] - x[start]) * (y[candidates] - y[start]) - (
            y[end] - y[start]
        ) * (x[candidates] - x[start])
        if (outside := candidates[cross_product > 0]).size:
            farthest = candidates[cross_product.argmax()]
            stack += [(farthest, end, outside), (start, farthest, outside)]
        else:
            vertices.append(start)
    return group.iloc[vertices].assign(
        points=[group["points"].sum()] + [0] * (len(vertices) - 1)
    )
