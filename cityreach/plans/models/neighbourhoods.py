"""Cluster grid cells into neighbourhood types across cities."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from cityreach.domain.access import has_green_nearby, has_transit_nearby
from cityreach.domain.analysis import read_results
from cityreach.functions.geometry import cell_of
from cityreach.functions.numbers import percentage_where
from cityreach.session import run_concurrently
from cityreach.sources.scratch import materialize, materialize_with

CELL_SIZE = 500

_CELL_KEY = ["city_id", "cell_x", "cell_y"]
_CELLS_PER_TASK = 100_000
_RESTARTS = 3


def neighbourhood_types(
    spark: SparkSession, data_dir: str, types: int = 5
) -> DataFrame:
    """Cluster the 500 m cells with served buildings using k-means and return each cell's metrics and ``type_id``.

    The features are density, building size, transit access and green access, each standardised over all
    cells. The model with the lowest training cost among several seeded restarts is used.
    """
    features = [
        log1p("building_count"),
        log1p("avg_building_area"),
        col("transit_pct"),
        col("green_pct"),
    ]
    cells, stats = materialize_with(
        read_results(spark, data_dir)
        .withColumns(
            {
                "cell_x": cell_of("bldg_x", CELL_SIZE),
                "cell_y": cell_of("bldg_y", CELL_SIZE),
            }
        )
        .groupBy(*_CELL_KEY)
        .agg(
            count("*").alias("building_count"),
            avg("building_area").alias("avg_building_area"),
            percentage_where(has_transit_nearby()).alias("transit_pct"),
            percentage_where(has_green_nearby()).alias("green_pct"),
        ),
        count=count("*"),
        means=array(*map(avg, features)),
        deviations=array(*map(stddev_pop, features)),
    )
    if not stats["count"]:
        return cells.withColumn("type_id", lit(0))

    # Casting to float masks rounding differences from summation order, and fixed partitioning and sorting make the
    # seeded initialisation deterministic, so results are reproducible on any Spark cluster.
    standardised = (
        ((feature - mean) / stddev if stddev > 1e-9 else lit(0)).cast("float")
        for feature, mean, stddev in zip(features, stats["means"], stats["deviations"])
    )
    num_partitions = math.ceil(stats["count"] / _CELLS_PER_TASK)
    training_data = materialize(
        cells.withColumn("features", array_to_vector(array(*standardised)))
        .repartition(num_partitions, *_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY)
    )
    # Unlike the block solver, the row solver handles having fewer distinct feature vectors than clusters.
    k_means = partial(
        KMeans, k=types, maxIter=100, tol=0.01, solver="row", predictionCol="type_id"
    )
    models = run_concurrently(
        spark,
        *(partial(k_means(seed=seed).fit, training_data) for seed in range(_RESTARTS)),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )
