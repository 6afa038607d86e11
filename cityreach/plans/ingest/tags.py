"""Normalise, parse and profile map feature tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    when,
    xxhash64,
)

from cityreach.domain.features import FEATURE_KEY, explode_tags, with_tags
from cityreach.functions.years import AS_OF_YEAR, YEAR_TAGS, tag_year, year_in_text
from cityreach.operators.skew import lookup_table
from cityreach.sources.inputs import read_input

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature and tag, whether tags are encoded as a map or as text. Null values are dropped."""
    return explode_tags(read_input(spark, data_dir, "map_features")).distinct()


def parse_year(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return each distinct year tag value with its occurrence count and parsed year, if any."""
    return (
        normalize_tags(spark, data_dir)
        .filter(col("tag_key").isin(*YEAR_TAGS))
        .groupBy(col("tag_value").alias("year_text"))
        .agg(count("*").alias("uses"))
        .withColumn("parsed_year", year_in_text(col("year_text"), as_of_year))
    )


def year_from_tags(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Resolve the year of each feature with year tags, reporting their count, the source tag and any conflict."""
    year_tag_count = sum(col("tags")[key].isNotNull().cast("int") for key in YEAR_TAGS)
    years = [col(key) for key in YEAR_TAGS]
    source_tag = coalesce(
        *(when(year.isNotNull(), key) for key, year in zip(YEAR_TAGS, years))
    )
    return (
        with_tags(read_input(spark, data_dir, "map_features"))
        .withColumn("year_tags", year_tag_count)
        .filter("year_tags > 0")
        .withColumns({key: tag_year(key, as_of_year) for key in YEAR_TAGS})
        .select(
            *FEATURE_KEY,
            "year_tags",
            source_tag.alias("source_tag"),
            coalesce(*years).alias("year_built"),
            (~least(*years).eqNullSafe(greatest(*years))).alias("conflicting"),
        )
        .distinct()
    )


def tag_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature count, coverage percentage and approximate distinct value count per city and tag key.

    Values are hashed before the shuffle and counted with HyperLogLog sketches, so long text adds no shuffle cost.
    """
    features = read_input(spark, data_dir, "map_features")
    city_totals = features.groupBy("city_id").agg(
        count_distinct("feature_id").alias("all_features")
    )
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("value_hash", _SKETCH_BITS))
    return (
        explode_tags(features)
        .select(*FEATURE_KEY, "tag_key", xxhash64("tag_value").alias("value_hash"))
        .distinct()
        .groupBy("city_id", "tag_key")
        .agg(count("*").alias("feature_count"), approx_distinct.alias("estimate"))
        .join(lookup_table(city_totals), "city_id")
        .selectExpr(
            "city_id",
            "tag_key",
            "feature_count",
            "100D * feature_count / all_features AS coverage_pct",
            "least(feature_count, greatest(1, estimate)) AS distinct_values",
        )
    )
