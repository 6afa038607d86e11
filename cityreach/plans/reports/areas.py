"""Spatial reports that group buildings by district, grid cell and built-up area."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    forall,
    lit,
    size,
    try_divide,
    when,
)

from cityreach.domain.access import (
    to_building_points,
    has_green_nearby,
    has_transit_nearby,
)
from cityreach.domain.analysis import read_results
from cityreach.functions.geometry import cell_of
from cityreach.functions.numbers import percentage_where
from cityreach.functions.projection import unproject_point, to_web_mercator_pixel
from cityreach.functions.years import known_year
from cityreach.operators.clustering import cluster_dbscan
from cityreach.operators.containment import points_in_polygons
from cityreach.operators.skew import join_figures
from cityreach.sources.inputs import read_input
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.tables import store

# Each size is a multiple of the first, so the cells nest.
PYRAMID_CELL_SIZES = [250, 1000, 4000, 16000]


def district_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute access and age metrics per district, over its city's served buildings inside or on its boundary.

    Districts may overlap or leave gaps. A district with an invalid boundary matches no buildings.
    """
    districts = read_input(spark, data_dir, "districts")
    is_finite = forall(
        "outline", lambda v: (F.abs(v.x) < math.inf) & (F.abs(v.y) < math.inf)
    )
    polygons = districts.filter((size("outline") >= 3) & is_finite).select(
        "district_id", "city_id", array(array("outline")).alias("shapes")
    )
    metric_cols = (
        "year_built",
        "nearest_distance",
        "nearby_modes",
        "nearby_green_area",
    )
    results = materialize(
        to_building_points(read_results(spark, data_dir), *metric_cols)
    )
    metrics = (
        points_in_polygons(results, polygons)
        .groupBy("district_id")
        .agg(
            count("*").alias("building_count"),
            avg("nearest_distance").alias("avg_transport_distance"),
            percentage_where(has_transit_nearby()).alias("transit_accessibility_pct"),
            percentage_where(has_green_nearby()).alias("green_accessibility_pct"),
            avg(known_year()).alias("avg_building_year"),
        )
    )
    return (
        districts.drop("outline")
        .join(metrics, "district_id", "left")
        .fillna(0, ["building_count"])
    )


def access_grid_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the building results into grid cells at each of ``PYRAMID_CELL_SIZES`` and write ``access_grid``.

    Buildings are aggregated once at the finest resolution, and those cells are rolled up to the coarser ones.
    """
    base_size = PYRAMID_CELL_SIZES[0]
    base_cells = (
        read_results(spark, data_dir)
        .groupBy(
            "city_id",
            cell_of("bldg_x", base_size).alias("cell_x"),
            cell_of("bldg_y", base_size).alias("cell_y"),
        )
        .agg(
            count("*").alias("buildings"),
            F.sum("building_area").alias("footprint"),
            F.sum("nearest_distance").alias("distance"),
            count("nearest_distance").alias("distances"),
            F.sum(known_year()).alias("year"),
            count(known_year()).alias("years"),
            count_if(has_transit_nearby()).alias("near_transit"),
            count_if(has_green_nearby()).alias("near_green"),
        )
    )

    def to_parent_cell(index_col: str) -> Column:
        return floor(col(index_col) / (col("cell_size") / base_size)).alias(index_col)

    cells = (
        base_cells.withColumn("cell_size", explode(lit(PYRAMID_CELL_SIZES)))
        .groupBy(
            "city_id", "cell_size", to_parent_cell("cell_x"), to_parent_cell("cell_y")
        )
        .agg(
            F.sum("buildings").alias("building_count"),
            F.sum("footprint").alias("footprint_area"),
            try_divide(F.sum("distance"), F.sum("distances")).alias(
                "avg_transport_distance"
            ),
            try_divide(F.sum("year"), F.sum("years")).alias("avg_building_year"),
            F.sum("near_transit").alias("near_transit"),
            F.sum("near_green").alias("near_green"),
        )
    )
    return store(
        cells,
        f"{output_folder(spark, output_dir)}/access_grid",
        ["city_id", "cell_size"],
    )


def building_lon_lat(spark: SparkSession, data_dir: str, zoom: int = 14) -> DataFrame:
    """Return each building's longitude and latitude in degrees, and its Web Mercator tile at ``zoom``."""
    tile_x, tile_y = to_web_mercator_pixel(col("lon"), col("lat"), 2**zoom)
    return (
        read_input(spark, data_dir, "buildings")
        .select("building_id", "city_id", *unproject_point("bldg_x", "bldg_y"))
        .withColumns({"tile_x": tile_x.cast("int"), "tile_y": tile_y.cast("int")})
    )


def built_up_clusters(
    spark: SparkSession, data_dir: str, gap: float = 100.0, min_buildings: int = 5
) -> DataFrame:
    """Cluster buildings into built-up areas with DBSCAN, and return each building's ``role`` and cluster.

    A "core" building has at least ``min_buildings`` within ``gap`` metres, a "border" building is near a core, and
    a "scattered" (noise) building has no cluster. The cluster id is the smallest id among its core buildings.
    """
    points = to_building_points(read_input(spark, data_dir, "buildings"))
    assignments = materialize(cluster_dbscan(points, "building_id", gap, min_buildings))
    members = assignments.filter("component IS NOT NULL")
    noise = assignments.filter("component IS NULL")
    clusters = members.groupBy("component").agg(
        F.min(when(col("role") == "core", col("building_id"))).alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    labelled_members = join_figures(members, clusters, ["component"], "cluster_size")
    return labelled_members.unionByName(noise, allowMissingColumns=True).drop(
        "component"
    )
