"""Street blocks (faces of the street network) and their building density."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lead,
    monotonically_increasing_id,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from cityreach.domain.access import to_building_points
from cityreach.domain.network import STRIP_ORDER, StreetNetwork, with_strips
from cityreach.functions.geometry import distance
from cityreach.operators.components import with_connected_components
from cityreach.operators.containment import points_in_polygons
from cityreach.operators.skew import lookup_table
from cityreach.sources.inputs import read_input
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.tables import store

# Rings with a signed area of at most this many square metres are slivers or the outer boundary of a network.
_MIN_AREA = 1.0
_BLOCK_KEY = ["from_node", "to_node"]


def street_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each block with its outline to ``street_blocks``, and return its size and building footprint metrics.

    A block is a ring of links traced by always taking the sharpest left turn and reversing at dead ends. It is keyed
    by its smallest directed link. Holes are not subtracted, so a building counts in every block that contains it.
    Links that leave a node at the same bearing are ordered clockwise by the id of their other endpoint.
    """
    ring_arcs = _assign_arcs_to_rings(StreetNetwork.read(spark, data_dir).arcs)
    rings = (
        ring_arcs.groupBy("component", "city_id")
        .agg(
            F.min(
                struct(col("tail").alias("from_node"), col("head").alias("to_node"))
            ).alias("name"),
            count("*").alias("link_count"),
            F.sum(distance("x", "y", "head_x", "head_y")).alias("perimeter"),
            expr("sum((x - head_x) * (y + head_y)) / 2 AS block_area"),
        )
        .where(col("block_area") > _MIN_AREA)
        .select(
            "component", "name.*", "city_id", "link_count", "perimeter", "block_area"
        )
    )
    block_columns = rings.columns[1:]
    arc_struct = struct("tail", "head", "a", "b", struct("x", "y").alias("at"))
    # Outer boundary rings are already filtered out, so collect_list only ever holds the arcs of a single block.
    blocks = materialize(
        ring_arcs.join(lookup_table(rings), ["component", "city_id"])
        .groupBy(*block_columns)
        .agg(sort_array(collect_list(arc_struct)).alias("steps"))
        .withColumn(
            "order", pandas_udf(_traversal_order, "array<int>")("steps.a", "steps.b")
        )
        .select(
            *block_columns,
            transform("order", lambda index: col("steps")[index].at).alias("outline"),
        )
    )
    buildings = to_building_points(
        read_input(spark, data_dir, "buildings"), "building_area"
    )
    building_stats = (
        points_in_polygons(
            buildings,
            blocks.selectExpr(
                "city_id", *_BLOCK_KEY, "array(array(outline)) AS shapes"
            ),
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            count("*").alias("building_count"),
            F.sum("building_area").alias("footprint_area"),
        )
    )
    block_metrics = blocks.join(building_stats, _BLOCK_KEY, "left").fillna(0)
    block_metrics = block_metrics.withColumn(
        "built_ratio", expr("footprint_area / block_area")
    )
    return store(
        block_metrics, f"{output_folder(spark, output_dir)}/street_blocks"
    ).drop("outline")


def _assign_arcs_to_rings(arcs: DataFrame) -> DataFrame:
    """Return each arc with its id ``a``, the id ``b`` of the next arc, and its ring id as ``component``."""
    head_coords = arcs.selectExpr(
        "tail AS head", "head AS tail", "x AS head_x", "y AS head_y"
    )
    links = arcs.where("tail < head").join(head_coords, ["tail", "head"])
    # The ids of a link's two directions differ only in the least significant bit.
    directed_arcs = materialize(
        links.withColumn("a", 2 * monotonically_increasing_id())
    ).selectExpr(
        "city_id",
        """stack(2, a, tail, head, x, y, head_x, head_y, a + 1, head, tail, head_x, head_y, x, y)
           AS (a, tail, head, x, y, head_x, head_y)""",
    )
    clockwise = Window.partitionBy("head").orderBy(
        expr("atan2(y - head_y, x - head_x)").desc(), "tail"
    )
    reverse_id = col("a").bitwiseXOR(1)
    ring_arcs = directed_arcs.withColumn(
        "b",
        coalesce(lead(reverse_id).over(clockwise), first(reverse_id).over(clockwise)),
    )
    return materialize(
        with_connected_components(ring_arcs, "a", with_strips(ring_arcs), STRIP_ORDER)
    )


def _traversal_order(numbers: pd.Series, following: pd.Series) -> pd.Series:
    """Return the indices of each ring's arcs in traversal order, starting from the first arc."""

    def traverse_ring(arc_ids: list[int], next_ids: list[int]) -> list[int]:
        index_by_id = {arc_id: index for index, arc_id in enumerate(arc_ids)}
        order = [0]
        while len(order) < len(arc_ids):
            order.append(index_by_id[next_ids[order[-1]]])
        return order

    return pd.Series(map(traverse_ring, numbers, following))
