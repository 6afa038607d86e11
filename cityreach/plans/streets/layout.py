"""Street orientation metrics per city. The layout determines how far walking distances exceed straight-line ones."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    degrees,
    floor,
    lit,
    ln,
    min_by,
    pmod,
    struct,
)

from cityreach.domain.features import explode_street_segments
from cityreach.functions.geometry import distance
from cityreach.sources.inputs import read_input

# Bearings are binned into sectors of this many degrees, the first of which is centred on north.
SECTOR_DEGREES = 10


def street_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how grid-like each city's streets are from the length-weighted distribution of their bearings.

    ``main_bearing`` is the dominant bearing, in degrees east of map north and below 180. ``grid_order`` normalizes
    the bearing ``entropy`` to 1 for a single square grid and 0 for uniformly distributed bearings
    (Boeing, "Urban spatial order", 2019).
    """
    bearing = degrees(atan2(col("bx") - col("ax"), col("by") - col("ay")))
    sector = (
        pmod(floor(bearing / SECTOR_DEGREES + 0.5), lit(180 // SECTOR_DEGREES))
        * SECTOR_DEGREES
    ).cast("int")
    share = col("share")
    grid_entropy = math.log(2)
    max_entropy = math.log(180 / SECTOR_DEGREES)
    return (
        explode_street_segments(read_input(spark, data_dir, "street_edges"))
        .groupBy("city_id", sector.alias("bearing"))
        .agg(F.sum(distance("ax", "ay", "bx", "by")).alias("length"))
        .withColumn(
            "share", col("length") / F.sum("length").over(Window.partitionBy("city_id"))
        )
        .groupBy("city_id")
        .agg(
            F.sum("length").alias("total_length"),
            min_by("bearing", struct(-share, "bearing")).alias("main_bearing"),
            F.sum(-share * ln(share)).alias("entropy"),
        )
        .withColumn(
            "grid_order",
            1
            - F.pow((col("entropy") - grid_entropy) / (max_entropy - grid_entropy), 2),
        )
    )
