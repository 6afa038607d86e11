"""Point-in-polygon join for polygons of any size, including polygons with holes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cityreach.operators.grid import GridConfig, Listing, grid_join
from cityreach.operators.shapes import explode_rings, explode_segments


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Join distinct points (``x``, ``y``) to the distinct polygons (``shapes``) that contain them, once per shape.

    A shape contains a point that is inside or on its exterior (first) ring and not strictly inside a hole. The test
    uses ray casting: a point is inside a ring if a ray in the positive x direction crosses it an odd number of times.
    Points are joined only to edges their rays intersect, so few edges are tested even for a long boundary.
    """
    polygon_columns = [
        name for name in polygons.columns if name not in ("shapes", *grid.keys)
    ]
    rings = explode_rings(polygons).selectExpr(
        "*", "'Polygon' AS geom_type", "array_min(ring.x) AS min_x"
    )
    # An edge's box covers all points whose rays can intersect it, except those to the left of the entire ring.
    edges = (
        explode_segments(rings)
        .drop("geom_type", "vertex_no")
        .selectExpr(
            "*",
            "greatest(ax, bx) AS max_x",
            "least(ay, by) AS min_y",
            "greatest(ay, by) AS max_y",
        )
    )
    matches = grid_join(points, edges, _find_boxes_overlapping_cells, grid)

    point_shape_key = [*matches.point_key, *polygon_columns, "shape_no"]
    return (
        matches.pairs(expr("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y"))
        .selectExpr("*", "(bx - ax) * (y - ay) - (by - ay) * (x - ax) AS side")
        .groupBy(*point_shape_key, "ring_no")
        .agg(
            expr(
                "count_if((ay > y) != (by > y) AND (side > 0) = (by > ay)) % 2 = 1 AS inside"
            ),
            expr("bool_or(side = 0 AND x >= least(ax, bx)) AS on_edge"),
        )
        .filter("IF(ring_no = 0, inside OR on_edge, inside AND NOT on_edge)")
        .groupBy(*point_shape_key)
        .agg(F.max("ring_no").alias("innermost"))
        .filter("innermost = 0")
        .select(*points.columns, *polygon_columns)
    )


def _find_boxes_overlapping_cells(cells: DataFrame, listing: Listing) -> DataFrame:
    return (
        listing.around(cells)
        .filter(
            "cell_y BETWEEN floor(min_y / cell_width) AND floor(max_y / cell_width)"
        )
        .filter(
            "cell_x BETWEEN floor(min_x / cell_width) AND floor(max_x / cell_width)"
        )
        .select(*listing.filed.columns)
    )
