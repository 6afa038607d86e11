"""Candidate pruning for nearest-neighbour and radius searches.

Points have ``x`` and ``y``, and sites ``site_x`` and ``site_y``. A site may also be a segment, which extends
``half_length`` in both directions from that position along the unit vector ``heading_x``, ``heading_y``.

The search for a cell starts from an anchor, the position on any site that is closest to the cell centre. The
positions closer to the anchor than to some other site form a convex set. So if the anchor is closer than that site
at all four corners of the cell, it is closer for every point in it, and the site is pruned (the filtering rule of
Kanungo et al., 2002). Each point is then compared with only a few sites, regardless of the search distance.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sqrt,
    when,
)

from cityreach.functions.geometry import distance
from cityreach.functions.reuse import built_once
from cityreach.operators.grid import (
    BBOX_COLUMNS,
    CELL_KEY,
    GridConfig,
    Listing,
    grid_join,
)

Aggregate = Callable[[Column | str], Column]

# Margin, in metres, for floating-point error in candidate selection. The final distance check uses no margin.
DISTANCE_TOLERANCE = 0.001

_SITE_GEOMETRY_COLUMNS = ["site_x", "site_y", "heading_x", "heading_y", "half_length"]
_CORNERS = list(product(("west", "east"), ("south", "north")))


def to_segment_sites(segments: DataFrame, *columns: str) -> DataFrame:
    """Convert segments (``ax``, ``ay`` to ``bx``, ``by``) to sites, keeping the given columns.

    Headings are normalized towards increasing x, so a segment and its reverse are the same site.
    """
    return (
        segments.withColumn("span", distance("ax", "ay", "bx", "by"))
        .selectExpr(
            "*", "IF(ax < bx OR ax = bx AND ay <= by, span, -span) AS signed_span"
        )
        .selectExpr(
            *columns,
            "(ax + bx) / 2 AS site_x",
            "(ay + by) / 2 AS site_y",
            "coalesce(try_divide(bx - ax, signed_span), 1) AS heading_x",
            "coalesce(try_divide(by - ay, signed_span), 0) AS heading_y",
            "span / 2 AS half_length",
        )
    )


def get_geometry_columns(sites: DataFrame) -> list[str]:
    """Return the names of the geometry columns present in ``sites``."""
    return [name for name in _SITE_GEOMETRY_COLUMNS if name in sites.columns]


def with_bounding_boxes(sites: DataFrame, reach: Column) -> DataFrame:
    """Add ``BBOX_COLUMNS``: the bounding box of all positions within ``reach`` of each site's position."""
    x = col("site_x")
    y = col("site_y")
    margin = reach + DISTANCE_TOLERANCE
    return sites.withColumns(
        dict(zip(BBOX_COLUMNS, (x - margin, y - margin, x + margin, y + margin)))
    )


def cell_circumradius() -> Column:
    """Return an upper bound on the distance from a cell's centre to any point in the cell."""
    return col("cell_width") * math.sqrt(0.5) + DISTANCE_TOLERANCE


def merge_aggregates(agg_fns: dict[str, Aggregate]) -> list[Column]:
    """Build expressions that aggregate each named column with its own function, keeping the column name."""
    return [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]


@dataclass(frozen=True)
class SearchSpec:
    """A search matching each point to all sites within ``radius`` and nearest-site candidates within ``reach``."""

    sites: DataFrame
    grid: GridConfig
    # For the k nearest neighbours, sites are hashed by id into k buckets, and each bucket supplies an anchor.
    k: int = 1
    site_id: str | None = None
    # Also keep sites that are up to this much farther than the nearest.
    tolerance: float = 0.0
    # Nearest sites are found separately for each combination of these columns.
    per: Sequence[str] = ()
    # If set, site identity is not preserved, and sites may be merged by aggregating these columns.
    combine: dict[str, Aggregate] = field(default_factory=dict)

    def pairs(
        self, points: DataFrame, keep_points: bool = False
    ) -> tuple[DataFrame, list[str]]:
        """Return the candidate point-site pairs with their ``distance``, and the key columns identifying a point."""
        matches = grid_join(points, self._boxes(), self._narrow, self.grid)
        site_distance = self._distance_from("x", "y")
        is_candidate = (
            self._beats_anchors("x", "y") | (site_distance <= col("radius"))
        ) & (site_distance <= col("reach"))
        return (
            matches.pairs(is_candidate, keep_points).withColumn(
                "distance", site_distance
            ),
            matches.point_key,
        )

    def _boxes(self) -> DataFrame:
        boxes = with_bounding_boxes(
            self.sites, col("reach") + (col("half_length") if self._has_segments else 0)
        )
        return (
            boxes.withColumn("lot", pmod(F.hash(self.site_id), lit(self.k)))
            if self.k > 1
            else boxes
        )

    def _narrow(self, cells: DataFrame, site_index: Listing) -> DataFrame:
        centre_distance = self._distance_from("centre_x", "centre_y")
        circumradius = cell_circumradius()
        max_half_length = F.max("half_length") if self._has_segments else lit(0.0)
        max_exprs = {"max_radius": F.max("radius"), "overhang": max_half_length}
        cell_anchors = (
            site_index.around(cells)
            .withColumn("gap", centre_distance)
            .groupBy(*cells.columns, *self.per)
            .agg(
                *self._anchors(),
                *(expr.alias(name) for name, expr in max_exprs.items()),
            )
        )
        cell_bounds = self.grid.with_centres(cell_anchors).selectExpr(
            "*",
            "centre_x - cell_width / 2 AS west",
            "centre_x + cell_width / 2 AS east",
            "centre_y - cell_width / 2 AS south",
            "centre_y + cell_width / 2 AS north",
        )
        # By the triangle inequality, no site beyond ``horizon`` can pass the corner test, which prunes most pairs cheaply.
        cell_bounds = cell_bounds.withColumn(
            "horizon",
            _knn_distance_bound("centre_x", "centre_y", self.k, self.tolerance)
            + 2 * circumradius,
        )
        passes_corner_test = reduce(
            operator.or_, (self._beats_anchors(x, y) for x, y in _CORNERS)
        )
        is_knn_candidate = (
            (centre_distance <= col("horizon"))
            & (centre_distance <= col("reach") + circumradius)
            & passes_corner_test
        )

        # A segment may be in range at just one end, with its midpoint up to the maximum half-length farther away.
        search_radius = greatest("horizon", col("max_radius") + circumradius) + col(
            "overhang"
        )
        candidates = site_index.around(
            cell_bounds, *self.per, sight=search_radius
        ).filter((centre_distance <= col("radius") + circumradius) | is_knn_candidate)
        columns = list(
            dict.fromkeys(
                [*site_index.filed.columns, *cell_anchors.drop(*max_exprs).columns]
            )
        )
        if self.combine and (site_index.is_dense or site_index.is_inherited):
            return self._pool(
                candidates,
                (centre_distance + circumradius <= col("radius"))
                & (centre_distance > col("horizon")),
                columns,
            )
        return candidates.select(*columns)

    def _anchors(self) -> list[Column]:
        """Build aggregates for each bucket's anchor: the position on its sites that is closest to the cell centre."""
        x, y = (
            _closest_on_segment("centre_x", "centre_y")
            if self._has_segments
            else ("site_x", "site_y")
        )
        anchors = []
        for bucket in range(self.k):
            centre_distance = (
                when(col("lot") == bucket, col("gap")) if self.k > 1 else "gap"
            )
            anchors += [
                min_by(x, centre_distance).alias(f"anchor{bucket}_x"),
                min_by(y, centre_distance).alias(f"anchor{bucket}_y"),
            ]
        return anchors

    def _beats_anchors(self, x: str, y: str) -> Column:
        return self._distance_from(x, y) <= _knn_distance_bound(
            x, y, self.k, self.tolerance
        )

    def _pool(
        self, candidates: DataFrame, is_mergeable: Column, columns: list[str]
    ) -> DataFrame:
        """Pre-aggregate the sites that are in range of every point in a cell but nearest to none.

        An arbitrary one of them represents the group. This avoids a join explosion where both sides are dense.
        """
        cell_key = [*CELL_KEY, *self.grid.keys, *self.per]
        geometry_key = (
            when(~col("is_pooled"), col(name))
            for name in get_geometry_columns(self.sites)
        )
        first_values = (
            first(name).alias(name)
            for name in columns
            if name not in (*cell_key, *self.combine)
        )
        groups = candidates.withColumn("is_pooled", is_mergeable).groupBy(
            *cell_key, *geometry_key
        )
        return groups.agg(*first_values, *merge_aggregates(self.combine)).select(
            *columns
        )

    @property
    def _has_segments(self) -> bool:
        return "half_length" in self.sites.columns

    def _distance_from(self, x: str, y: str) -> Column:
        return (
            _distance_to_segment(x, y)
            if self._has_segments
            else distance(x, y, "site_x", "site_y")
        )


@built_once
def _knn_distance_bound(x: str, y: str, k: int, tolerance: float) -> Column:
    """Return the distance to the farthest anchor, plus tolerance. No site beyond it can be among the ``k`` nearest."""
    anchor_distances = [
        distance(x, y, f"anchor{bucket}_x", f"anchor{bucket}_y") for bucket in range(k)
    ]
    max_distance = (
        greatest(*(coalesce(dist, lit(math.inf)) for dist in anchor_distances))
        if k > 1
        else anchor_distances[0]
    )
    return max_distance + (tolerance + DISTANCE_TOLERANCE)


def _segment_offsets(x: str, y: str) -> tuple[Column, Column]:
    dx = col(x) - col("site_x")
    dy = col(y) - col("site_y")
    heading_x = col("heading_x")
    heading_y = col("heading_y")
    return dx * heading_x + dy * heading_y, dx * heading_y - dy * heading_x


@built_once
def _distance_to_segment(x: str, y: str) -> Column:
    parallel, perpendicular = _segment_offsets(x, y)
    beyond_end = greatest(F.abs(parallel) - col("half_length"), lit(0.0))
    return sqrt(F.pow(perpendicular, 2) + F.pow(beyond_end, 2))


@built_once
def _closest_on_segment(x: str, y: str) -> tuple[Column, Column]:
    parallel, _ = _segment_offsets(x, y)
    offset = greatest(-col("half_length"), least(parallel, col("half_length")))
    return col("site_x") + offset * col("heading_x"), col("site_y") + offset * col(
        "heading_y"
    )
