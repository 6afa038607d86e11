"""Extract the building, stop, green and street layers and build flat tables from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when
from pyspark.sql.types import StructType

from cityreach.domain.analysis import FLAT_TABLES
from cityreach.domain.features import (
    LAYERS,
    LAYER_RULES,
    extract_buildings,
    extract_green_spaces,
    measure_streets,
    locate_features,
    rules_met,
    extract_stops,
    with_tags,
)
from cityreach.domain.metrics import count_rows_by_city
from cityreach.functions.years import AS_OF_YEAR, whole_year
from cityreach.sources.inputs import read_input, read_inputs
from cityreach.sources.schemas import PREPARED_SCHEMAS
from cityreach.sources.scratch import output_folder
from cityreach.sources.tables import store, store_all


def extract_city_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw map data by the tag rules into the tables ``layers/<layer>``, with tags and geometry.

    Returns one row per feature and matching rule, with the matched ``tag_value``, and one row per street edge.
    """
    features, edges = read_inputs(spark, data_dir, "map_features", "street_edges")
    tagged = with_tags(features).withColumnRenamed("feature_id", "source_id")
    tag_value = coalesce(
        *(
            when(col("rule") == name, col("tags")[rule.key])
            for name, rule in LAYER_RULES.items()
        )
    )
    tables = {
        layer: tagged.withColumn("rule", explode(rules_met(layer)))
        .dropDuplicates(["source_id", "city_id", "rule"])
        .withColumn("tag_value", tag_value)
        for layer in LAYERS
    }
    streets = edges.withColumnRenamed("edge_id", "source_id")
    tables["street"] = streets.withColumns(
        {"rule": lit("street"), "tag_value": col("highway")}
    )

    stored = store_all(tables, f"{output_folder(spark, output_dir)}/layers")
    layer_dfs = (
        df.select(
            "city_id", "source_id", "rule", lit(layer).alias("layer"), "tag_value"
        )
        for layer, df in stored.items()
    )
    return reduce(DataFrame.union, layer_dfs)


def prepare_buildings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Store each building's centroid, footprint area and construction year as ``prepared_buildings``."""
    located = locate_features(
        read_input(spark, data_dir, "map_features"), "building", as_of_year=as_of_year
    )
    return _store_prepared(extract_buildings(located), "prepared_buildings", output_dir)


def prepare_stops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each stop's position as ``prepared_stops``, with one row per transport mode served."""
    located = locate_features(read_input(spark, data_dir, "map_features"), "stop")
    return _store_prepared(extract_stops(located), "prepared_stops", output_dir)


def prepare_green_spaces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each green space's area and centroid as ``prepared_green_spaces``, with one row per matching rule."""
    located = locate_features(read_input(spark, data_dir, "map_features"), "green")
    return _store_prepared(
        extract_green_spaces(located), "prepared_green_spaces", output_dir
    )


def prepare_streets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each edge's length and width as ``prepared_streets``. Unparseable widths default to 5 m."""
    streets = measure_streets(read_input(spark, data_dir, "street_edges"))
    return _store_prepared(streets, "prepared_streets", output_dir)


def load_flat_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the four flat input tables partitioned by city, with NaN years as null, and report row counts.

    The report has a row for every table and every city that is ``listed`` in ``cities`` or has any rows.
    """
    cities, buildings, *other_tables = read_inputs(
        spark, data_dir, "cities", *FLAT_TABLES
    )
    tables = dict(
        zip(
            FLAT_TABLES,
            [buildings.withColumn("year_built", whole_year()), *other_tables],
        )
    )
    stored = store_all(tables, output_folder(spark, output_dir))
    missing_year = stored["buildings"].filter("year_built IS NULL")
    return (
        count_rows_by_city({**stored, "undated": missing_year, "listings": cities})
        .unpivot(
            ["city_id", "undated", "listings"],
            list(FLAT_TABLES),
            "table_name",
            "row_count",
        )
        .selectExpr(
            "city_id",
            "table_name",
            "row_count",
            "IF(table_name = 'buildings', undated, 0) AS null_years",
            "listings > 0 AS listed",
        )
    )


def _store_prepared(
    df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    schema = StructType.fromDDL(PREPARED_SCHEMAS[table_name])
    return store(
        df.to(schema), f"{output_folder(df.sparkSession, output_dir)}/{table_name}"
    )
