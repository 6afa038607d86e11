"""Exact radius and nearest-neighbour queries from points (``x``, ``y``) to sites (``site_x``, ``site_y``).

Distance limits are inclusive. Nearest-neighbour queries also accept segment sites from ``to_segment_sites``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    when,
)

from cityreach.functions.geometry import cell_of, cells_near, distance
from cityreach.operators.grid import GridConfig, Listing, grid_join
from cityreach.operators.ranking import first_row_per_group, top_k_per_group
from cityreach.operators.search import (
    DISTANCE_TOLERANCE,
    Aggregate,
    SearchSpec,
    cell_circumradius,
    merge_aggregates,
    get_geometry_columns,
    with_bounding_boxes,
)
from cityreach.operators.skew import broadcast_if_small, lookup_table
from cityreach.session import run_concurrently
from cityreach.sources.scratch import materialize, materialize_with

# An unbounded search multiplies its radius by this factor on each pass, and uses this many cells per radius.
_SEARCH_EXPANSION_FACTOR = 8
_CELLS_PER_SEARCH_RADIUS = 12


@dataclass(frozen=True)
class SiteLayer:
    """One category of sites and the metrics that ``summarize_nearby`` computes for it."""

    sites: DataFrame
    # Maximum search distance for the nearest site.
    reach: float
    # The named weights are aggregated over the sites within this radius, which is capped at the reach.
    radius: float = 0.0
    weights: dict[str, Column] = field(default_factory=dict)
    combine: Aggregate = F.sum


def sites_within(
    points: DataFrame,
    sites: DataFrame,
    radius: float | Column,
    grid: GridConfig | None = None,
) -> DataFrame:
    """Return every point-site pair at most ``radius`` apart, with its ``distance``.

    If a ``grid`` is given, the radius may be a column of the sites.
    """
    grid = grid or GridConfig(cell_size=max(GridConfig.cell_size, radius / 2))

    def prune_candidates(cells: DataFrame, site_index: Listing) -> DataFrame:
        in_range = (
            distance("centre_x", "centre_y", "site_x", "site_y")
            <= radius + cell_circumradius()
        )
        return (
            site_index.around(cells).filter(in_range).select(*site_index.filed.columns)
        )

    site_distance = distance("x", "y", "site_x", "site_y")
    pairs = grid_join(
        points, with_bounding_boxes(sites, lit(radius)), prune_candidates, grid
    ).pairs(site_distance <= radius)
    return pairs.select(
        *points.columns,
        *_get_attribute_columns(sites, grid),
        site_distance.alias("distance"),
    )


def close_pairs(
    points: DataFrame, sites: DataFrame, radius: float, cell_size: float | None = None
) -> DataFrame:
    """Run a cheaper ``sites_within`` when one side is known to have no dense cells. Site coordinates are retained.

    Sites are replicated to every cell in range. Cells are one radius wide by default; wider ones pay off when there
    are many sites. The sites are counted and broadcast if small enough. Otherwise this is a plain shuffle join on
    the cell, in which adaptive query execution handles skew on the other side.
    """
    margin = radius + DISTANCE_TOLERANCE
    cell_width = cell_size or margin
    gridded_points = points.withColumns(
        {"cell_x": cell_of("x", cell_width), "cell_y": cell_of("y", cell_width)}
    )
    site_cells = {
        "cell_x": cells_near("site_x", margin, cell_width),
        "cell_y": cells_near("site_y", margin, cell_width),
    }
    estimated_rows = sites.count() * (2 * margin / cell_width + 1) ** 2
    return (
        gridded_points.join(
            broadcast_if_small(sites.withColumns(site_cells), estimated_rows),
            ["cell_x", "cell_y", "city_id"],
        )
        .drop("cell_x", "cell_y")
        .withColumn("distance", distance("x", "y", "site_x", "site_y"))
        .filter(col("distance") <= radius)
    )


def with_nearby_point_count(
    sites: DataFrame,
    points: DataFrame,
    radius: float,
    output_col: str,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Add ``output_col`` to every site: the number of points in the same city within ``radius``.

    Where both sides are sparse, points are counted pairwise. Dense cells on either side use the grid join with
    points and sites swapped, which splits dense site cells and pre-aggregates the points that are entirely in range.
    """
    location_key = ["city_id", "site_x", "site_y"]
    cell_key = grid.cell_key

    def split_by_density(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        gridded = grid.place(df, lit(0))
        dense_cells, metrics = materialize_with(
            gridded.groupBy(*cell_key).count().filter(col("count") > grid.crowd),
            cells=count("*"),
        )
        if not metrics["cells"]:
            return df, None
        dense_cells = broadcast_if_small(dense_cells, metrics["cells"])
        return tuple(
            gridded.join(dense_cells, cell_key, how).select(*df.columns)
            for how in ("left_anti", "left_semi")
        )

    def count_with_grid_join(
        centres: DataFrame, points_to_count: DataFrame
    ) -> DataFrame:
        layers = {
            "crowd": SiteLayer(
                points_to_count.toDF(*location_key),
                radius,
                radius,
                {output_col: lit(1)},
            )
        }
        return summarize_nearby(centres, layers, grid).select(
            "city_id", "x", "y", output_col
        )

    points = points.select("city_id", "x", "y")
    locations = materialize(sites.select(*location_key).distinct()).toDF(
        *points.columns
    )
    (sparse_points, dense_points), (sparse_locations, dense_locations) = (
        run_concurrently(
            sites.sparkSession,
            lambda: split_by_density(points),
            lambda: split_by_density(locations),
        )
    )
    counts = close_pairs(
        sparse_points, sparse_locations.toDF(*location_key), radius
    ).select(*location_key, lit(1).alias(output_col))
    if dense_points is not None:
        counts = counts.union(count_with_grid_join(sparse_locations, dense_points))
    if dense_locations is not None:
        counts = counts.union(count_with_grid_join(dense_locations, points))
    location_counts = counts.groupBy(*location_key).agg(
        F.sum(output_col).alias(output_col)
    )
    return sites.join(lookup_table(location_counts), location_key, "left").fillna(
        0, [output_col]
    )


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    reach: float,
    k: int,
    per: Sequence[str] = (),
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return each point's ``k`` nearest sites within ``reach``, breaking ties by the smaller id.

    Each row has a ``distance``, a 1-based ``rank`` and the ``next_distance`` of the following rank, if any.
    Sites are ranked separately for each combination of the ``per`` columns. Unmatched points are dropped.
    """
    candidates = top_k_per_group(
        sites, [*get_geometry_columns(sites), *grid.keys, *per], [site_id], k
    ).drop("rank")
    search = SearchSpec(
        _with_distance_limits(candidates, reach), grid, k=k, site_id=site_id, per=per
    )
    pairs, point_key = search.pairs(points)
    group_cols = [*point_key, *per]
    order_by = ["distance", site_id]
    next_distance = lead("distance").over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return top_k_per_group(pairs, group_cols, order_by, k).select(
        *points.columns,
        *_get_attribute_columns(sites, grid),
        "distance",
        "rank",
        next_distance.alias("next_distance"),
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    reach: float,
    tolerance: float = 0.0,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Add the ``distance`` and attributes of each point's nearest site within ``reach``, or nulls if there is none.

    Sites within ``tolerance`` of the minimum distance count as tied, and ties are broken by the smallest id.
    """
    candidates = first_row_per_group(
        sites, [*get_geometry_columns(sites), *grid.keys], [site_id]
    )
    search = SearchSpec(
        _with_distance_limits(candidates, reach + tolerance), grid, tolerance=tolerance
    )
    pairs, point_key = search.pairs(points, keep_points=True)
    if tolerance:
        min_distance = F.min("distance").over(Window.partitionBy(*point_key))
        pairs = pairs.withColumn(
            "distance", when(col("distance") <= min_distance + tolerance, min_distance)
        )
    nearest = first_row_per_group(
        pairs, point_key, [asc_nulls_last("distance"), site_id]
    )
    in_reach = col("distance") <= reach
    site_cols = [
        when(in_reach, col(name)).alias(name)
        for name in (*_get_attribute_columns(sites, grid), "distance")
    ]
    return nearest.select(*points.columns, *site_cols)


def with_nearest_site_unbounded(
    points: DataFrame, sites: DataFrame, site_id: str, first_reach: float
) -> DataFrame:
    """Run ``with_nearest_site`` with no distance limit. Only points in cities without sites get nulls.

    Points with no site within ``first_reach`` are retried with a growing radius on progressively coarser grids, so
    that no cell is compared with all the sites of a large city.
    """
    cities_with_sites = lookup_table(sites.select("city_id").distinct())
    results = [points.join(cities_with_sites, "city_id", "left_anti")]
    unmatched = points.join(cities_with_sites, "city_id", "left_semi")
    reach = first_reach
    while True:
        nearest, metrics = materialize_with(
            with_nearest_site(
                unmatched,
                sites,
                site_id,
                reach,
                grid=GridConfig(cell_size=reach / _CELLS_PER_SEARCH_RADIUS),
            ),
            unanswered=count_if(col("distance").isNull()),
        )
        results.append(nearest.filter("distance IS NOT NULL"))
        if not metrics["unanswered"]:
            return _union_by_name(results)
        unmatched = nearest.filter("distance IS NULL").select(*points.columns)
        reach = reach * _SEARCH_EXPANSION_FACTOR


def summarize_nearby(
    points: DataFrame, layers: dict[str, SiteLayer], grid: GridConfig = GridConfig()
) -> DataFrame:
    """Add each layer's nearest-site distance, ``<name>_distance``, and aggregated weights to every point.

    The distance is null beyond the layer's reach, and an aggregate is null if no site is within the radius.
    Co-located sites are merged first, then all layers are computed in a single pass over the points.
    """
    layer_dfs, agg_fns, agg_exprs = [], {}, []
    for layer_index, (name, layer) in enumerate(layers.items()):
        weights = [column.alias(weight) for weight, column in layer.weights.items()]
        sites = layer.sites.select(
            *grid.keys,
            *get_geometry_columns(layer.sites),
            lit(layer_index).alias("layer"),
            *weights,
        )
        layer_dfs.append(_with_distance_limits(sites, layer.reach, layer.radius))
        agg_exprs.append(
            F.min(when(col("layer") == layer_index, col("distance"))).alias(
                f"{name}_distance"
            )
        )
        for weight in layer.weights:
            agg_fns[weight] = layer.combine
            agg_exprs.append(
                layer.combine(when(expr("distance <= radius"), col(weight))).alias(
                    weight
                )
            )

    sites = _union_by_name(layer_dfs)
    location_key = [name for name in sites.columns if name not in agg_fns]
    merged_sites = (
        sites.groupBy(*location_key).agg(*merge_aggregates(agg_fns))
        if agg_fns
        else sites.distinct()
    )
    pairs, point_key = SearchSpec(
        merged_sites, grid, per=["layer"], combine=agg_fns
    ).pairs(points, keep_points=True)
    return (
        pairs.groupBy(*point_key)
        .agg(*agg_exprs)
        .drop(*(set(point_key) - set(points.columns)))
    )


def _with_distance_limits(
    sites: DataFrame, reach: float, radius: float = 0.0
) -> DataFrame:
    return sites.withColumns(
        {"reach": lit(float(reach)), "radius": lit(float(min(radius, reach)))}
    )


def _get_attribute_columns(sites: DataFrame, grid: GridConfig) -> list[str]:
    return [
        name
        for name in sites.columns
        if name not in (*grid.keys, *get_geometry_columns(sites))
    ]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
