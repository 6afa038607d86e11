"""End-to-end pipelines from raw map features and street edges to published GeoJSON and metrics documents."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)

from cityreach.domain.access import ACCESS_COLUMNS
from cityreach.domain.analysis import FlatTables, streets_by_width
from cityreach.domain.documents import (
    METRICS,
    build_geojson_files,
    compute_document_metrics,
    get_city_names,
    build_metrics_files,
)
from cityreach.domain.features import (
    FEATURE_KEY,
    LAYERS,
    measure_streets,
    locate_features,
)
from cityreach.domain.versions import (
    CONTENT_COLUMNS,
    edits_to_versions,
    is_live,
    snapshot_to_versions,
    get_superseding_versions,
    get_latest_versions,
)
from cityreach.functions.names import output_prefix
from cityreach.functions.years import AS_OF_YEAR
from cityreach.operators.skew import lookup_table
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_inputs, read_optional_input
from cityreach.sources.scratch import materialize, materialize_with, output_folder
from cityreach.sources.site import DOCUMENT_SUFFIX, GEOJSON_SUFFIX, Site
from cityreach.sources.tables import StoredTable

log = logging.getLogger(__name__)

EXAMPLE_PLACE = "Varnhollow, Estrany"


def analyze_all_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Analyse and publish every listed city in one job, overwriting all previous output, and return their metrics.

    Cities without buildings are skipped. Each city's status is logged and written to ``_run_summary``.
    """
    cities, features = read_inputs(spark, data_dir, "cities", "map_features")
    city_names = lookup_table(get_city_names(cities))
    located_features = locate_features(features, *LAYERS, as_of_year=as_of_year)
    tables = _build_flat_tables(
        located_features,
        data_dir,
        lambda df: df.join(city_names, "city_id", "left_semi"),
    )
    site = Site(spark, output_folder(spark, output_dir))
    return _publish(tables, materialize(tables.results()), city_names, site).select(
        "city_id", "place_name", *METRICS
    )


def analyze_one_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    place_name: str = EXAMPLE_PLACE,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Add or refresh the city that exactly matches ``place_name``, and return its building results.

    Other cities in the output folder are unchanged. If the name is unknown or the city has no buildings,
    an error is logged, nothing is written and an empty DataFrame is returned.
    """
    cities, features = read_inputs(spark, data_dir, "cities", "map_features")
    city_names = get_city_names(cities.filter(col("place_name") == place_name))
    # Collect the few matching city ids as literals to enable predicate pushdown.
    city_filter = col("city_id").isin([city.city_id for city in city_names.collect()])
    located_features = locate_features(features, *LAYERS, as_of_year=as_of_year)
    tables = _build_flat_tables(
        located_features, data_dir, lambda df: df.filter(city_filter)
    )
    results, stats = materialize_with(tables.results(), rows=count("*"))
    if stats["rows"]:
        _publish(
            tables,
            results,
            city_names,
            Site(spark, output_folder(spark, output_dir)),
            replacing=(),
        )
    else:
        log.error(
            "Nothing was written for %s: no such city, or it has no buildings",
            place_name,
        )
    return results.select(
        "city_id",
        col("building_id").alias("feature_id"),
        output_prefix(lit(place_name)).alias("output_prefix"),
        "bldg_x",
        "bldg_y",
        "building_area",
        "year_built",
        *ACCESS_COLUMNS,
    )


def republish_changed_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Publish all cities from the pre-edit snapshot, then apply the edits with ``update_published_cities``."""
    output_dir = output_folder(spark, output_dir)
    analyze_all_cities(spark, data_dir, output_dir, as_of_year)
    return update_published_cities(spark, data_dir, output_dir, as_of_year)


def update_published_cities(
    spark: SparkSession, data_dir: str, output_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Incrementally apply the edits to a published folder, and return each city's old and new metrics.

    A city's ``edition`` is a hash of the edits that supersede its snapshot. Only cities with an unpublished edition
    are recomputed. Their ``action`` is "added", "rewritten" or "withdrawn"; all others are "untouched". The index
    switches to the new files atomically, so an interrupted run leaves every city on its previous version. The
    update is idempotent.
    """
    cities, features, edits = read_inputs(
        spark, data_dir, "cities", "map_features", "feature_edits"
    )
    site = Site(spark, output_dir)
    published_editions = site.read_index().selectExpr("city_id", "edition AS published")
    old_metrics = materialize(
        site.read_documents().unpivot("city_id", METRICS, "metric", "old_value")
    )
    latest_edits = materialize(
        get_superseding_versions(
            get_latest_versions(snapshot_to_versions(features).drop(*CONTENT_COLUMNS)),
            edits_to_versions(edits),
        )
    )
    editions = latest_edits.groupBy("city_id").agg(
        F.hex(bit_xor(xxhash64("edit_id"))).alias("edition")
    )
    changed_cities, change_stats = materialize_with(
        get_city_names(cities)
        .join(editions, "city_id", "left")
        .join(published_editions, "city_id", "left")
        .fillna("", ["edition", "published"])
        .filter("edition != published")
        .drop("published"),
        ids=collect_set("city_id"),
    )
    is_changed = col("city_id").isin(list(change_stats["ids"]))
    if change_stats["ids"]:
        unedited = features.join(
            lookup_table(latest_edits.select(*FEATURE_KEY)), FEATURE_KEY, "left_anti"
        )
        merged = unedited.unionByName(
            latest_edits.filter(is_live()).select(*FEATURE_KEY, *CONTENT_COLUMNS),
            allowMissingColumns=True,
        )
        located_features = locate_features(
            merged.filter(is_changed), *LAYERS, as_of_year=as_of_year
        )
        tables = _build_flat_tables(
            located_features, data_dir, lambda df: df.filter(is_changed)
        )
        _publish(
            tables,
            materialize(tables.results()),
            changed_cities,
            site,
            replacing=set(change_stats["ids"]),
        )

    new_metrics = materialize(
        site.read_documents().unpivot("city_id", METRICS, "metric", "new_value")
    )
    action = (
        when(isnull("was_listed"), "added")
        .when(isnull("is_listed"), "withdrawn")
        .when(is_changed, "rewritten")
        .otherwise("untouched")
    )
    return (
        old_metrics.withColumn("was_listed", lit(True))
        .join(
            new_metrics.withColumn("is_listed", lit(True)),
            ["city_id", "metric"],
            "full",
        )
        .select("city_id", "metric", action.alias("action"), "old_value", "new_value")
    )


def _build_flat_tables(
    located_features: DataFrame,
    data_dir: str,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> FlatTables:
    """Build flat tables filtered by ``filter_rows``, scanning the features and street edges once each."""

    def flatten_streets(edges: DataFrame) -> DataFrame:
        return filter_rows(streets_by_width(measure_streets(edges)))

    spark = located_features.sparkSession
    features, streets = run_concurrently(
        spark,
        lambda: materialize(filter_rows(located_features)),
        lambda: read_optional_input(spark, data_dir, "street_edges", flatten_streets),
    )
    return FlatTables.from_map(features, streets)


def _publish(
    tables: FlatTables,
    results: DataFrame,
    city_names: DataFrame,
    site: Site,
    replacing: Collection[int] | None = None,
) -> DataFrame:
    """Write the run summary for ``city_names``, publish the analysed cities' outputs, and return their metrics."""
    spark = results.sparkSession
    metrics, geojson = run_concurrently(
        spark,
        lambda: materialize(compute_document_metrics(tables, results)),
        lambda: build_geojson_files(results),
    )
    summary_table = StoredTable(spark, f"{site.path}/_run_summary", partition_by=())
    written, _ = run_concurrently(
        spark,
        lambda: site.write(
            geojson.union(build_metrics_files(metrics)).join(city_names, "city_id")
        ),
        lambda: _write_run_summary(
            tables.summary(city_names, metrics),
            summary_table,
            keep_other_cities=replacing is not None,
        ),
    )
    site.enter(written, GEOJSON_SUFFIX, DOCUMENT_SUFFIX, replacing=replacing)
    return metrics.join(city_names, "city_id")


def _write_run_summary(
    summary: DataFrame, table: StoredTable, keep_other_cities: bool
) -> None:
    summary = materialize(summary)
    for city in summary.collect():
        if city.status == "complete":
            log.info(
                "Analysed %s",
                ", ".join(f"{name}={value}" for name, value in city.asDict().items()),
            )
        else:
            log.warning(
                "Skipped %s (city %d): it has no buildings to analyse",
                city.place_name,
                city.city_id,
            )
    if not (keep_other_cities and table.exists()):
        table.replace(summary)
    elif not summary.subtract(table.read()).isEmpty():
        table.replace(
            table.read().join(summary, "city_id", "left_anti").unionByName(summary)
        )
