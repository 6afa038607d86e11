"""Green space access per building, with distances measured to green space centroids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cityreach.domain.access import (
    GREEN_NEARBY_RADIUS,
    GREEN_MAX_DISTANCE,
    BUILDING_LOCATION_COLUMNS,
    to_building_points,
    get_buildings_near_green,
    to_green_sites,
    has_green_nearby,
    measure_access,
)
from cityreach.operators.proximity import (
    SiteLayer,
    sites_within,
    summarize_nearby,
    with_nearest_site,
    with_nearby_point_count,
)
from cityreach.operators.siting import select_sites_greedily
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_inputs

HECTARE = 10_000


def green_access(
    spark: SparkSession, data_dir: str, max_distance: float = GREEN_MAX_DISTANCE
) -> DataFrame:
    """Compute each building's distance to the nearest green space and the total area of those within 500 m.

    Buildings with no green space within ``max_distance`` are excluded, unless their city has none at all.
    """
    buildings, green = read_inputs(spark, data_dir, "buildings", "green_spaces")
    return get_buildings_near_green(
        buildings.select(*BUILDING_LOCATION_COLUMNS), green, max_distance
    ).drop("bldg_x", "bldg_y")


def green_within_radius(
    spark: SparkSession, data_dir: str, radius: float = GREEN_MAX_DISTANCE
) -> DataFrame:
    """Return all (building, green space) pairs at most ``radius`` metres apart, flagged ``nearby`` within 500 m."""
    buildings, green = read_inputs(spark, data_dir, "buildings", "green_spaces")
    return sites_within(
        to_building_points(buildings), to_green_sites(green), radius
    ).select(
        "building_id",
        "green_id",
        "city_id",
        "green_area",
        col("distance").alias("green_distance"),
        (col("distance") <= GREEN_NEARBY_RADIUS).alias("nearby"),
    )


def nearest_green_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each building's nearest green space of any size and of at least a hectare; null if none is within 1000 m."""
    buildings, green = read_inputs(spark, data_dir, "buildings", "green_spaces")

    def find_nearest(min_area: int) -> DataFrame:
        sites = to_green_sites(green).filter(col("green_area") >= min_area)
        return (
            with_nearest_site(
                to_building_points(buildings), sites, "green_id", GREEN_MAX_DISTANCE
            )
            .withColumn("min_area", lit(min_area))
            .selectExpr(
                "building_id",
                "min_area",
                "city_id",
                "green_id",
                "green_area",
                "distance AS green_distance",
            )
        )

    nearest_any, nearest_large = run_concurrently(
        spark, partial(find_nearest, 0), partial(find_nearest, HECTARE)
    )
    return nearest_any.union(nearest_large)


def green_share_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's share of green area, splitting each space equally among the buildings within 500 m."""
    buildings, green = read_inputs(spark, data_dir, "buildings", "green_spaces")
    points = to_building_points(buildings)
    spaces = with_nearby_point_count(
        to_green_sites(green), points, GREEN_NEARBY_RADIUS, "users"
    ).filter("users > 0")
    weights = {
        "green_count": lit(1),
        "shared_green_area": col("green_area") / col("users"),
    }
    shares = summarize_nearby(
        points,
        {"green": SiteLayer(spaces, GREEN_NEARBY_RADIUS, GREEN_NEARBY_RADIUS, weights)},
    )
    return shares.select("building_id", "city_id", *weights).fillna(0)


def new_park_sites(spark: SparkSession, data_dir: str, picks: int = 5) -> DataFrame:
    """Greedily select ``picks`` new park sites per city, each covering the most additional buildings within 500 m.

    Candidates are the centres of the 500 m cells that contain a building with no green area within that distance.
    """
    buildings, green = read_inputs(spark, data_dir, "buildings", "green_spaces")
    access = measure_access(
        buildings.select(*BUILDING_LOCATION_COLUMNS),
        green_spaces=green,
        green_reach=GREEN_NEARBY_RADIUS,
    )
    return select_sites_greedily(
        to_building_points(access.filter(~has_green_nearby())),
        GREEN_NEARBY_RADIUS,
        picks,
    )
