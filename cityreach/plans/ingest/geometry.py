"""Validation, projection, measurement, clipping and overlap detection for map feature geometries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode,
)

from cityreach.domain.features import FEATURE_KEY, project_layer_features
from cityreach.functions.geometry import USABLE, geometry_status, is_usable
from cityreach.functions.projection import project_point, project_shapes
from cityreach.operators.containment import points_in_polygons
from cityreach.operators.grid import GridConfig
from cityreach.operators.shapes import explode_rings, measure_shapes
from cityreach.operators.skew import find_hot_keys, salt, repartition_small_scan
from cityreach.sources.inputs import read_input, read_inputs
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.tables import store_all

# Cell sizes are in degrees for boundaries (about a kilometre) and in metres for footprints (a few building plots).
_BOUNDARY_GRID = GridConfig(
    cell_size=0.01, keys=(), max_cell_pairs=100_000_000, crowd=50_000
)
_FOOTPRINT_GRID = GridConfig(cell_size=200.0)
# Number of buildings with an identical footprint that one task handles in the salted joins.
_TRACES_PER_TASK = 1000


def validate_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split features into the deduplicated ``usable_features`` and ``quarantined_features`` tables.

    Returns every feature with its number of ``copies`` and its ``status``: "usable", or the reason its geometry
    is invalid ("missing", "empty" or "bad_vertex").
    """
    features = read_input(spark, data_dir, "map_features")

    def deduplicate(df: DataFrame) -> DataFrame:
        first_values = (
            first(name).alias(name) for name in df.columns if name not in FEATURE_KEY
        )
        return df.groupBy("feature_id", "city_id").agg(
            *first_values, count("*").alias("copies")
        )

    tables = {
        "usable_features": deduplicate(features.filter(is_usable())).withColumn(
            "status", lit(USABLE)
        ),
        "quarantined_features": deduplicate(features.filter(~is_usable())).withColumn(
            "status", geometry_status()
        ),
    }
    usable, quarantined = store_all(tables, output_folder(spark, output_dir)).values()
    return usable.union(quarantined).select(*FEATURE_KEY, "copies", "status")


def project_lambert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the vertices of all usable features to Lambert-93 metres, indexed from 0 by shape, ring and vertex."""
    features = read_input(spark, data_dir, "map_features").filter(is_usable())
    deduplicated = features.groupBy("feature_id", "city_id").agg(
        first("geometry").alias("shapes")
    )
    return (
        explode_rings(deduplicated)
        .select("*", posexplode("ring").alias("vertex_no", "vertex"))
        .select(
            *FEATURE_KEY,
            "shape_no",
            "ring_no",
            "vertex_no",
            *project_point("vertex.lon", "vertex.lat"),
        )
    )


def feature_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area, length and centroid of every usable feature: points, lines and polygons with holes."""
    features = repartition_small_scan(
        read_input(spark, data_dir, "map_features"), *FEATURE_KEY
    )
    shapes = features.filter(is_usable()).select(
        *FEATURE_KEY, "geom_type", project_shapes().alias("shapes")
    )
    return measure_shapes(shapes).withColumnsRenamed(
        {"x": "centroid_x", "y": "centroid_y"}
    )


def clip_features_to_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the features of a bulk extract to each city whose boundary contains one of their vertices.

    Longitude and latitude are treated as planar. ``delivered`` is true if the input already had that assignment.
    """
    cities, features = read_inputs(spark, data_dir, "cities", "map_features")
    vertices = materialize(
        features.filter(is_usable())
        .selectExpr("feature_id", "inline(flatten(flatten(geometry))) AS (x, y)")
        .distinct()
    )
    planar = col("boundary").cast("array<array<array<struct<x: double, y: double>>>>")
    boundaries = cities.filter(is_usable("boundary")).select(
        "city_id", planar.alias("shapes")
    )
    contained_vertices = points_in_polygons(vertices, boundaries, _BOUNDARY_GRID)
    return (
        contained_vertices.selectExpr(
            *FEATURE_KEY, "true AS held", "false AS delivered"
        )
        .union(features.selectExpr(*FEATURE_KEY, "false", "true"))
        .groupBy(*FEATURE_KEY)
        .agg(bool_or("held").alias("held"), bool_or("delivered").alias("delivered"))
        .filter("held")
        .drop("held")
    )


def overlapping_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings whose centroid lies in the footprint of another (the host), which inflates counts and areas.

    ``mutual`` flags pairs that contain each other's centroid, such as a building digitised twice. Each distinct
    footprint is tested once, and footprint pairs are expanded to building pairs only in the final joins.
    """
    footprints = materialize(
        project_layer_features(read_input(spark, data_dir, "map_features"), "building")
        .selectExpr(
            "*", "unhex(md5(to_json(struct(city_id, geom_type, geometry)))) AS print"
        )
        .select(*FEATURE_KEY, "print", "geom_type", "shapes")
    )
    unique_shapes = materialize(footprints.drop("feature_id").distinct())
    centroids = materialize(
        measure_shapes(unique_shapes).selectExpr(
            "city_id", "print", "area AS building_area", "x", "y"
        )
    )
    hosts = unique_shapes.join(
        centroids.filter("building_area > 0"), ["city_id", "print"]
    ).selectExpr(
        "city_id", "print AS host_print", "building_area AS host_area", "shapes"
    )
    unordered_pair_window = Window.partitionBy(
        least("print", "host_print"), greatest("print", "host_print")
    )
    pairs = (
        points_in_polygons(centroids, hosts, _FOOTPRINT_GRID)
        .select("print", "host_print", "building_area", "host_area")
        .distinct()
        .withColumn(
            "mutual",
            (count("*").over(unordered_pair_window) == 2) | expr("print = host_print"),
        )
    )
    buildings = footprints.select(*FEATURE_KEY, "print").distinct()
    hot_keys = find_hot_keys(
        buildings.groupBy("print").count(), ["print"], "count", _TRACES_PER_TASK
    )
    contained, pairs = salt(buildings, pairs, hot_keys)
    contained = contained.join(pairs, ["print", "part"]).drop("print", "part")
    hosts = buildings.selectExpr("feature_id AS host_id", "print AS host_print")
    contained, hosts = salt(
        contained, hosts, hot_keys.withColumnRenamed("print", "host_print")
    )
    return (
        contained.join(hosts, ["host_print", "part"])
        .filter("feature_id != host_id")
        .select(*FEATURE_KEY, "host_id", "building_area", "host_area", "mutual")
    )
