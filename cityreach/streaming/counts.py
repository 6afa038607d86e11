"""Streaming aggregations per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, unix_micros

from cityreach.domain.features import FEATURE_KEY, LAYERS
from cityreach.domain.versions import (
    edits_to_versions,
    locate_versions,
    snapshot_to_versions,
    get_superseding_versions,
)
from cityreach.functions.dates import utc_date
from cityreach.functions.years import age_period, known_year
from cityreach.sources.inputs import read_input
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.tables import StoredTable
from cityreach.streaming.feeds import (
    BATCHES,
    process_available_batches,
    upsert_streaming_aggregate,
    read_input_stream,
)

LATE_AFTER_SECONDS = 3600

# Use decimals so that adding and subtracting areas does not accumulate floating-point error.
_AREA_DECIMAL_TYPE = "decimal(38, 9)"


def stream_age_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain an age histogram of all buildings in each city as building rows arrive."""
    work_dir = f"{output_folder(spark, output_dir)}/age_histogram"
    histogram = (
        read_input_stream(spark, "buildings", data_dir, work_dir, batches)
        .groupBy("city_id", age_period().alias("age_period"))
        .agg(
            count("*").alias("building_count"),
            F.sum("building_area").alias("footprint_area"),
            F.min(known_year()).alias("oldest_year"),
            F.max(known_year()).alias("newest_year"),
        )
    )
    total_buildings = F.sum("building_count").over(Window.partitionBy("city_id"))
    return upsert_streaming_aggregate(
        histogram, work_dir, ["city_id", "age_period"]
    ).select(
        "city_id",
        "age_period",
        "building_count",
        "footprint_area",
        (100.0 * col("building_count") / total_buildings).alias("percentage"),
        "oldest_year",
        "newest_year",
    )


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count edits per city, UTC day and kind, along with how many arrived over an hour late.

    Edits are deduplicated by ``edit_id``. Edits and their duplicates can arrive months late, so there is no
    watermark: a late edit updates the stored counts for the day it was made.
    """
    work_dir = f"{output_folder(spark, output_dir)}/edit_activity"
    kind = col("edit_kind")
    delay_micros = unix_micros("received_at") - unix_micros("edited_at")
    daily_counts = (
        read_input_stream(spark, "feature_edits", data_dir, work_dir, batches)
        .select("edit_id", "city_id", "edit_kind", "edited_at", "received_at")
        .dropDuplicates(["edit_id"])
        .groupBy("city_id", utc_date("edited_at").alias("edit_day"))
        .agg(
            count("*").alias("edit_count"),
            count_if(kind == "create").alias("creates"),
            count_if(kind == "modify").alias("modifies"),
            count_if(kind == "delete").alias("deletes"),
            count_if(delay_micros > LATE_AFTER_SECONDS * 1_000_000).alias("late_edits"),
        )
    )
    return upsert_streaming_aggregate(daily_counts, work_dir, ["city_id", "edit_day"])


def stream_layer_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the count and area of live features per city and tag rule by applying edits to the map snapshot.

    Each batch subtracts the versions it supersedes and adds their replacements, so totals are never fully recomputed.
    Current feature versions are kept in a stored table because there is one for every feature in the map.
    """
    work_dir = f"{output_folder(spark, output_dir)}/layer_counts"
    features = StoredTable(spark, f"{work_dir}/features", FEATURE_KEY)
    totals = StoredTable(spark, f"{work_dir}/table", partition_by=())
    snapshot = snapshot_to_versions(read_input(spark, data_dir, "map_features"))
    features.replace(locate_versions(snapshot, *LAYERS), label="snapshot")
    totals.replace(
        _sum_contributions(_contributions(features.read(), "rules", "area", sign=1)),
        label="snapshot",
    )

    def process_batch(edits: DataFrame, label: str) -> None:
        incoming_versions = locate_versions(edits_to_versions(edits), *LAYERS)
        stored_versions = features.read(matching=edits.select(*FEATURE_KEY))
        changes = materialize(
            get_superseding_versions(
                stored_versions, incoming_versions, "rules", "area"
            )
        )
        added = _contributions(changes, "rules", "area", sign=1)
        removed = _contributions(changes, "old_rules", "old_area", sign=-1)
        # Commit totals first: until the features are merged, a replayed batch computes the same changes.
        totals.replace(
            _sum_contributions(totals.read().union(added).union(removed)), label
        )
        features.merge(changes.drop("old_rules", "old_area"), label)

    process_available_batches(
        read_input_stream(spark, "feature_edits", data_dir, work_dir, batches),
        work_dir,
        process_batch,
    )
    return totals.read().withColumn("total_area", col("total_area").cast("double"))


def _contributions(
    features: DataFrame, rules_col: str, area_col: str, sign: int
) -> DataFrame:
    return features.select(
        "city_id",
        explode(rules_col).alias("rule"),
        lit(sign).alias("feature_count"),
        (sign * col(area_col)).cast(_AREA_DECIMAL_TYPE).alias("total_area"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return (
        contributions.groupBy("city_id", "rule")
        .agg(
            F.sum("feature_count").alias("feature_count"),
            F.sum("total_area").alias("total_area"),
        )
        .filter("feature_count > 0")
    )
