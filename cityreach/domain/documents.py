"""JSON documents published for each city. Missing and non-finite numbers are serialized as explicit nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from cityreach.domain.analysis import FlatTables
from cityreach.domain.metrics import (
    age_histogram,
    count_stops_by_mode,
    aggregate_by_year,
)
from cityreach.functions.names import output_prefix
from cityreach.functions.numbers import finite_or_null
from cityreach.sources.scratch import materialize
from cityreach.sources.site import (
    DOCUMENT_FIELDS,
    FEATURES_PER_FILE,
    document_files,
    geojson_files,
)

NESTED_METRICS = ("transport_mode_distribution", "building_age_distribution")
METRICS = [key for key in DOCUMENT_FIELDS if key not in NESTED_METRICS]

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def get_city_names(cities: DataFrame) -> DataFrame:
    """Return the ``place_name`` and ``output_prefix`` used to publish each city."""
    return cities.select(
        "city_id", "place_name", output_prefix(col("place_name")).alias("output_prefix")
    )


def build_feature_properties() -> list[Column]:
    """Return the building result columns aliased to their GeoJSON property names."""
    return [
        finite_or_null("building_area").alias("building_area"),
        col("year_built"),
        finite_or_null("nearest_distance").alias("transit_distance"),
        col("nearby_modes").alias("transit_modes"),
        finite_or_null("nearest_green_distance").alias("green_distance"),
        finite_or_null("nearby_green_area").alias("nearby_green_area"),
    ]


def build_geojson_files(
    results: DataFrame, features_per_file: int = FEATURES_PER_FILE
) -> DataFrame:
    """Build GeoJSON files with one Point Feature per building result, using projected coordinates in metres."""
    feature = struct(
        lit("Feature").alias("type"),
        struct(lit("Point").alias("type"), array("x", "y").alias("coordinates")).alias(
            "geometry"
        ),
        struct(
            col("building_id").cast("string").alias("id"), *build_feature_properties()
        ).alias("properties"),
    )
    points = results.withColumnsRenamed({"bldg_x": "x", "bldg_y": "y"})
    return geojson_files(
        points, "building_id", to_json(feature, _KEEP_NULLS_OPTIONS), features_per_file
    )


def compute_document_metrics(tables: FlatTables, results: DataFrame) -> DataFrame:
    """Compute the scalar metrics and ``NESTED_METRICS`` for the metrics document, one row per analysed city."""
    yearly_totals = materialize(aggregate_by_year(results))
    mode_entry = struct("transport_mode", "stop_count")
    modes = (
        count_stops_by_mode(tables.transport_stops)
        .groupBy("city_id")
        .agg(_collect_sorted_list(mode_entry).alias("modes"))
    )
    period_entry = struct(
        "age_period", "count", col("percentage").cast("double").alias("percentage")
    )
    periods = (
        age_histogram(yearly_totals)
        .groupBy("city_id")
        .agg(_collect_sorted_list(period_entry).alias("periods"))
    )
    return (
        tables.metrics(yearly_totals)
        .join(modes, "city_id", "left")
        .join(periods, "city_id", "left")
        .withColumn(
            "transport_mode_distribution",
            coalesce(map_from_entries("modes"), create_map()),
        )
        .withColumn("building_age_distribution", coalesce("periods", array()))
        .drop("modes", "periods")
    )


def build_metrics_files(metrics: DataFrame) -> DataFrame:
    """Build one JSON document per row of ``compute_document_metrics`` output."""
    fields = (
        col(key) if key in NESTED_METRICS else finite_or_null(key).alias(key)
        for key in DOCUMENT_FIELDS
    )
    return document_files(metrics, to_json(struct(*fields), _KEEP_NULLS_OPTIONS))


def build_output_files(
    tables: FlatTables, features_per_file: int = FEATURES_PER_FILE
) -> DataFrame:
    """Build the GeoJSON files and metrics document for every city with at least one served building."""
    results = materialize(tables.results())
    return build_geojson_files(results, features_per_file).union(
        build_metrics_files(compute_document_metrics(tables, results))
    )


def _collect_sorted_list(element: Column) -> Column:
    return sort_array(collect_list(element))
