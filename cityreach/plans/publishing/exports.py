"""Publish analysis results computed from the flat tables, and read the published output back."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    map_entries,
    rank,
    struct,
    transform,
    when,
)

from cityreach.domain.analysis import FlatTables, read_results
from cityreach.domain.documents import (
    METRICS,
    NESTED_METRICS,
    build_output_files,
    build_geojson_files,
    compute_document_metrics,
    get_city_names,
    build_metrics_files,
)
from cityreach.operators.skew import lookup_table
from cityreach.sources.inputs import read_input
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.site import (
    DOCUMENT_SUFFIX,
    FEATURES_PER_FILE,
    GEOJSON_SUFFIX,
    Site,
)

log = logging.getLogger(__name__)

# Metrics used to rank cities. For those in ASCENDING_METRICS, the lowest value ranks first.
RANKED_METRICS = [
    "avg_transport_distance",
    "transit_accessibility_pct",
    "green_accessibility_pct",
    "green_space_ratio",
    "building_to_street_ratio",
    "median_building_year",
]
ASCENDING_METRICS = ["avg_transport_distance", "median_building_year"]


def export_building_geojson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_per_file: int = FEATURES_PER_FILE,
) -> DataFrame:
    """Publish the building results as GeoJSON in one folder per city, then read back and return the features.

    Large cities are split into FeatureCollections of about ``features_per_file`` buildings each.
    """
    files = build_geojson_files(
        materialize(read_results(spark, data_dir)), features_per_file
    )
    site = Site(spark, output_folder(spark, output_dir))
    site.publish(files, GEOJSON_SUFFIX)
    return site.read_features().selectExpr(
        "properties.id",
        "city_id",
        "type AS feature_type",
        "geometry.type AS geometry_type",
        "geometry.coordinates[0] AS x",
        "geometry.coordinates[1] AS y",
        "properties.building_area",
        "properties.year_built",
        "properties.transit_distance",
        "properties.transit_modes",
        "properties.green_distance",
        "properties.nearby_green_area",
    )


def export_city_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per city with its metrics, mode counts and age histogram.

    Returns the published documents flattened to one row per numeric or null value, keyed by its dotted ``path``.
    """

    def build_leaf(value: Column, *path: Column | str) -> Column:
        return struct(
            concat_ws(".", *map(lit, path)).alias("path"),
            value.cast("double").alias("value"),
        )

    modes, periods = NESTED_METRICS
    leaves = concat(
        array(*(build_leaf(col(key), key) for key in METRICS)),
        transform(
            map_entries(modes), lambda mode: build_leaf(mode.value, modes, mode.key)
        ),
        transform(
            periods,
            lambda period: build_leaf(
                period["count"], periods, period.age_period, "count"
            ),
        ),
        transform(
            periods,
            lambda period: build_leaf(
                period.percentage, periods, period.age_period, "percentage"
            ),
        ),
    )
    return _publish_documents(spark, data_dir, output_dir).select(
        "city_id", inline(leaves)
    )


def city_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the metrics documents, then rank all cities in the folder on each of ``RANKED_METRICS``."""
    return rank_cities(
        _publish_documents(spark, data_dir, output_dir),
        read_input(spark, data_dir, "cities"),
    )


def rank_cities(documents: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per document and ranked metric, where rank 1 is the top city."""
    metric_window = Window.partitionBy("metric")
    sort_direction = when(col("metric").isin(ASCENDING_METRICS), 1).otherwise(-1)
    return (
        documents.unpivot("city_id", RANKED_METRICS, "metric", "value")
        .join(cities.select("city_id", "place_name"), "city_id", "left")
        .select(
            "city_id",
            "metric",
            "place_name",
            "value",
            rank_ascending(sort_direction * col("value"), metric_window).alias(
                "city_rank"
            ),
            count("value").over(metric_window).cast("int").alias("cities_ranked"),
        )
    )


def rank_ascending(value: Column, window: WindowSpec) -> Column:
    """Rank values in ascending order. Values equal to six decimal places tie, and nulls get a null rank."""
    return when(
        value.isNotNull(),
        rank().over(window.orderBy(F.round(value, 6).asc_nulls_last())),
    )


def publish_city_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_per_file: int = FEATURES_PER_FILE,
) -> DataFrame:
    """Publish each city's GeoJSON and metrics under its name, plus the index that a city picker loads first.

    Cities missing from the ``cities`` table use their id as the name. Returns each index entry with counts read
    from its published files.
    """
    city_names = lookup_table(get_city_names(read_input(spark, data_dir, "cities")))
    files = build_output_files(
        FlatTables.read(spark, data_dir), features_per_file
    ).join(city_names, "city_id", "left")
    files = files.withColumn(
        "output_prefix", coalesce("output_prefix", col("city_id").cast("string"))
    )
    site = Site(spark, output_folder(spark, output_dir))
    site.publish(files, GEOJSON_SUFFIX, DOCUMENT_SUFFIX)
    return (
        site.read_index()
        .join(_read_published_contents(site), "city_id")
        .selectExpr(
            "city_id",
            "place_name",
            "output_prefix",
            "menu_order",
            "folder",
            "size(geojson) AS geojson_files",
            "features",
            "distinct_ids",
            "total_buildings",
            "bbox[0] AS min_x",
            "bbox[2] AS max_x",
            "bbox[1] AS min_y",
            "bbox[3] AS max_y",
        )
    )


def publish_unfinished_cities(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish GeoJSON and metrics for cities not completed by earlier runs, leaving the others unchanged.

    Each city is marked as finished as soon as its files are written, so an interrupted run only has to redo the
    pending cities. Returns each published city's counts and metrics, and the run that completed it.
    """
    return finish_site(Site(spark, output_dir), data_dir)


def finish_site(site: Site, data_dir: str) -> DataFrame:
    """Same as ``publish_unfinished_cities``, but for an existing ``Site`` instance."""
    tables = FlatTables.read(site.spark, data_dir)
    finished_cities = lookup_table(site.finished_cities().drop("entry"))
    pending_buildings = tables.buildings.join(finished_cities, "city_id", "left_anti")
    if not pending_buildings.isEmpty():
        run_number = 1 + (finished_cities.agg(F.max("finished_in_run")).first()[0] or 0)
        site.publish_and_mark(
            build_output_files(replace(tables, buildings=pending_buildings)), run_number
        )
        log.info("Run %d finished all open cities", run_number)
    site.list_finished_cities()
    stat_cols = (
        "features",
        "distinct_ids",
        "total_buildings",
        "avg_transport_distance",
        "green_accessibility_pct",
    )
    published = _read_published_contents(site).join(site.finished_cities(), "city_id")
    return published.select("city_id", *stat_cols, "finished_in_run")


def _read_published_contents(site: Site) -> DataFrame:
    """Read each city's metrics document, with ``features`` and ``distinct_ids`` counts from its GeoJSON."""
    return (
        site.read_features()
        .groupBy("city_id")
        .agg(
            count("*").alias("features"),
            count_distinct("properties.id").alias("distinct_ids"),
        )
        .join(site.read_documents(), "city_id")
    )


def _publish_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    tables = FlatTables.read(spark, data_dir)
    site = Site(spark, output_folder(spark, output_dir))
    site.publish(
        build_metrics_files(compute_document_metrics(tables, tables.results())),
        DOCUMENT_SUFFIX,
    )
    return site.read_documents()
