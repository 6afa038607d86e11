"""Import legacy outputs, which are stored in one folder per town and have no city id."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode_outer,
    flatten,
    isnotnull,
    isnull,
    lower,
    min_by,
    split,
    struct,
    when,
)

from cityreach.functions.names import output_prefix, unescape_name
from cityreach.functions.numbers import finite_or_null
from cityreach.plans.publishing.exports import rank_ascending
from cityreach.sources.folders import Folder
from cityreach.sources.inputs import SourceError, read_input
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.site import (
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    DOCUMENT_SUFFIX,
    FEATURE_SCHEMA,
    GEOJSON_SUFFIX,
    with_finite_metrics,
)
from cityreach.sources.tables import store

log = logging.getLogger(__name__)

# Legacy writers stored years as doubles, with NaN for unknown values.
_COLLECTION_SCHEMA = f"features array<struct<{FEATURE_SCHEMA.replace('year_built: int', 'year_built: double')}>>"
_DECIMAL_PROPERTIES = (
    "building_area",
    "year_built",
    "transit_distance",
    "green_distance",
    "nearby_green_area",
)
_REPAIRED_METRICS = ("avg_building_year", "newest_building_year")


def import_archive(
    spark: SparkSession, data_dir: str, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an archive as ``imported_buildings`` and ``imported_metrics``, and return one row for each of its folders.

    A folder belongs to a city if exactly one has its town, in any case. The mean and newest year, which older
    documents give as NaN, are worked out again from the Features. Folders without a single city and files that
    cannot be read are logged. The archive is only read.
    """
    if not Folder(spark, archive_dir).exists():
        raise SourceError(f"{archive_dir} is no folder")
    output_dir = output_folder(spark, output_dir)
    features = materialize(
        _read_files(spark, archive_dir, GEOJSON_SUFFIX, _COLLECTION_SCHEMA)
        .withColumn(
            "feature", explode_outer(when(isnull("unreadable"), col("features")))
        )
        .selectExpr(
            "town",
            "unreadable",
            "feature IS NOT NULL AS is_feature",
            "get(feature.geometry.coordinates, 0) AS x",
            "get(feature.geometry.coordinates, 1) AS y",
            "feature.properties.*",
        )
        .withColumns({name: finite_or_null(name) for name in _DECIMAL_PROPERTIES})
    )
    store(
        features.filter("is_feature").drop("unreadable", "is_feature"),
        f"{output_dir}/imported_buildings",
        ["town"],
    )

    valid_year = when(col("year_built") > 0, col("year_built"))
    feature_stats = features.groupBy("town").agg(
        count_if("is_feature").alias("features"),
        count_if(col("is_feature") & isnull("green_distance")).alias("without_green"),
        avg(valid_year).alias("avg_building_year"),
        F.max(valid_year).alias("newest_building_year"),
        collect_set("unreadable").alias("bad_collections"),
    )
    document = struct(
        *(name for name in DOCUMENT_FIELDS if name not in _REPAIRED_METRICS)
    )
    documents = (
        with_finite_metrics(
            _read_files(spark, archive_dir, DOCUMENT_SUFFIX, DOCUMENT_SCHEMA)
        )
        .groupBy("town")
        .agg(
            min_by(document, when(isnull("unreadable"), col("file"))).alias("document"),
            collect_set("unreadable").alias("bad_documents"),
        )
        .select("town", "document.*", "bad_documents")
    )
    folders = materialize(
        feature_stats.join(documents, "town", "full")
        .join(
            _cities_by_town(read_input(spark, data_dir, "cities")),
            lower("town") == col("prefix"),
            "left",
        )
        .fillna(0, ["candidates", "features", "without_green"])
    )
    _log_folder_problems(folders)
    store(
        folders.drop("prefix", "bad_collections", "bad_documents"),
        f"{output_dir}/imported_metrics",
        (),
    )
    return folders.select(
        "town",
        "candidates",
        "city_id",
        "place_name",
        "features",
        "without_green",
        *_REPAIRED_METRICS,
        "avg_transport_distance",
        rank_ascending(col("avg_transport_distance"), Window.partitionBy()).alias(
            "transit_rank"
        ),
    )


def _read_files(
    spark: SparkSession, archive_dir: str, suffix: str, schema: str
) -> DataFrame:
    """Read JSON files, adding ``file``, ``town`` (the folder name) and ``unreadable`` (the path, if corrupt)."""
    records = spark.read.json(
        archive_dir,
        f"{schema}, damaged_text string",
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{suffix}",
        columnNameOfCorruptRecord="damaged_text",
    )
    file_path = col("_metadata.file_path")
    # The path is a URI, so the folder name is double-encoded.
    town = unescape_name(unescape_name(element_at(split(file_path, "/"), -2)))
    columns = {
        "file": file_path,
        "town": town,
        "unreadable": when(isnotnull("damaged_text"), file_path),
    }
    return records.withColumns(columns).drop("damaged_text")


def _cities_by_town(cities: DataFrame) -> DataFrame:
    is_unique = count("*") == 1
    return cities.groupBy(output_prefix(col("place_name")).alias("prefix")).agg(
        count("*").cast("int").alias("candidates"),
        *(
            when(is_unique, F.min(name)).alias(name)
            for name in ("city_id", "place_name")
        ),
    )


def _log_folder_problems(folders: DataFrame) -> None:
    bad_files = flatten(array_compact(array("bad_collections", "bad_documents"))).alias(
        "bad_files"
    )
    problems = folders.select("town", "candidates", bad_files).filter(
        "candidates != 1 OR size(bad_files) > 0"
    )
    for town, candidate_count, files in problems.collect():
        if candidate_count != 1:
            log.warning("The folder of %s matches %d cities", town, candidate_count)
        for file in files:
            log.warning("Left out %s: it cannot be read", file)
