"""Build the walkable street network and snap buildings and stops to it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, nullifzero

from cityreach.domain.features import measure_streets
from cityreach.functions.geometry import cell_of
from cityreach.functions.projection import project_point
from cityreach.operators.grid import GridConfig
from cityreach.operators.proximity import with_nearest_site
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize

# Maximum distance for snapping a building or stop to the street network.
STREET_MAX_DISTANCE = 1000
# Streets are denser than stops, so the search uses a finer grid.
STREET_GRID = GridConfig(cell_size=160.0)
# This sort order preserves spatial locality: any contiguous range of arcs covers a compact part of the network.
STRIP_ORDER = ["city_id", "strip", "y"]
_STRIP_WIDTH = 50_000


def with_strips(arcs: DataFrame) -> DataFrame:
    """Add the ``strip`` column used by ``STRIP_ORDER``."""
    return arcs.withColumn("strip", cell_of("x", _STRIP_WIDTH))


@dataclass(frozen=True)
class StreetNetwork:
    """A city's street graph, with junctions as nodes and streets as directed arcs."""

    # All nodes, including isolated ones: node_id, city_id, x, y.
    nodes: DataFrame
    # One arc per link and direction: city_id, tail, head, length, and the tail's x and y.
    arcs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StreetNetwork":
        """Read the network, keeping the shortest positive-length edge between each pair of distinct nodes in a city.

        Pedestrians can walk either way along any road, so direction and road class are ignored.
        """
        nodes, edges = read_inputs(spark, data_dir, "street_nodes", "street_edges")
        nodes = nodes.select("node_id", "city_id", *project_point("lon", "lat"))
        endpoints = ("from_node", "to_node")
        links = (
            measure_streets(edges.filter("from_node != to_node"))
            .groupBy(
                "city_id", least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
            )
            .agg(F.min(nullifzero("street_length")).alias("length"))
            .filter("length IS NOT NULL")
        )
        arcs = (
            links.selectExpr(
                "city_id", "stack(2, a, b, b, a) AS (tail, head)", "length"
            )
            .join(
                nodes.withColumnRenamed("node_id", "head"),
                ["head", "city_id"],
                "left_semi",
            )
            .join(nodes.withColumnRenamed("node_id", "tail"), ["tail", "city_id"])
        )
        return cls(nodes, materialize(arcs))

    def attach(self, points: DataFrame) -> DataFrame:
        """Snap ``x``, ``y`` points to the nearest connected ``node`` at Euclidean distance ``leg`` (nulls if none)."""
        connected_nodes = self.arcs.selectExpr(
            "city_id", "tail AS node", "x AS site_x", "y AS site_y"
        )
        snapped_points = with_nearest_site(
            points, connected_nodes, "node", STREET_MAX_DISTANCE, grid=STREET_GRID
        )
        return snapped_points.withColumnRenamed("distance", "leg")
