"""Map feature versioning: an initial snapshot followed by edits that may arrive out of order.

A version row has ``city_id``, ``feature_id``, ``version`` and ``edit_id``, which is null for the snapshot. The
highest version takes precedence. Ties go to the snapshot, then to the highest ``edit_id``. Precedence depends
only on row values, so results are independent of arrival order, duplicates and batch boundaries.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_first,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from cityreach.domain.features import FEATURE_KEY, rules_met, with_tags
from cityreach.functions.geometry import is_usable
from cityreach.functions.projection import project_shapes
from cityreach.operators.ranking import first_row_per_group
from cityreach.operators.shapes import measure_shapes
from cityreach.operators.skew import repartition_small_scan

_VERSION_KEY = [*FEATURE_KEY, "version", "edit_id", "edit_kind", "edited_at"]
CONTENT_COLUMNS = ["tags", "geom_type", "geometry"]


def is_live() -> Column:
    """Return true for versions that are not deletes."""
    return col("edit_kind") != "delete"


def version_precedence_order() -> list[Column]:
    """Return the sort order for a feature's versions, highest precedence first."""
    return [desc("version"), desc_nulls_first("edit_id")]


def snapshot_to_versions(features: DataFrame) -> DataFrame:
    """Convert map features to version rows with ``edit_kind`` "snapshot". Does not deduplicate."""
    snapshot_metadata = {
        "edit_id": lit(None).cast("bigint"),
        "edit_kind": lit("snapshot"),
        "edited_at": lit(None).cast("timestamp_ltz"),
    }
    return (
        with_tags(repartition_small_scan(features, *FEATURE_KEY))
        .withColumns(snapshot_metadata)
        .select(*_VERSION_KEY, *CONTENT_COLUMNS)
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to version rows. Does not deduplicate."""
    return edits.select(*_VERSION_KEY, *CONTENT_COLUMNS)


def split_by_arrival_time(edits: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split edits into batches covering equal ``received_at`` intervals, earliest first."""
    arrival_micros = unix_micros("received_at")
    min_micros, max_micros = edits.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return []
    boundaries = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * i // num_batches)
        )
        for i in range(num_batches + 1)
    ]
    return [
        edits.filter((edits.received_at >= start) & (edits.received_at < end))
        for start, end in pairwise(boundaries)
    ]


def locate_versions(versions: DataFrame, *layers: str) -> DataFrame:
    """Return deduplicated version rows with their matching ``rules`` in ``layers``, ``area`` and centroid ``x``, ``y``.

    Deletes and rows with unusable geometry match no rules, but are retained because they supersede older versions.
    """
    rules = rules_met(*layers)
    is_eligible = is_live() & (size(rules) > 0) & is_usable()
    projected_versions = versions.withColumn("counts", is_eligible).select(
        *_VERSION_KEY,
        when(col("counts"), rules).otherwise(array()).alias("rules"),
        "geom_type",
        when(col("counts"), project_shapes()).alias("shapes"),
    )
    return measure_shapes(projected_versions).drop("length")


def get_latest_versions(versions: DataFrame, *per: str) -> DataFrame:
    """Return the latest row for each feature, optionally also grouped by ``per``. The row may be a delete."""
    return first_row_per_group(
        versions, [*reversed(FEATURE_KEY), *per], version_precedence_order()
    )


def get_superseding_versions(
    stored: DataFrame, incoming: DataFrame, *old_columns: str
) -> DataFrame:
    """Return each feature's latest ``incoming`` row if it supersedes its single ``stored`` row.

    The stored values of ``old_columns`` are added as ``old_<column>``.
    """
    old_exprs = (
        col(name).alias(f"old_{name}") for name in ("version", "edit_id", *old_columns)
    )
    return (
        get_latest_versions(incoming)
        .join(stored.select(*FEATURE_KEY, *old_exprs), FEATURE_KEY, "left")
        .filter(
            "old_version IS NULL OR version > old_version OR version = old_version AND edit_id > old_edit_id"
        )
        .drop("old_version", "old_edit_id")
    )


def build_version_history(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per feature and version: the snapshot, if any, and each later version's top-precedence edit."""
    # The rebalance hint leaves a plain shuffle on both sides of the join, which AQE needs to split a skewed feature.
    snapshot_versions = (
        snapshot.groupBy(*FEATURE_KEY)
        .agg(F.max("version").alias("first_version"))
        .hint("rebalance")
    )
    newer_edits = edits.join(snapshot_versions, FEATURE_KEY, "left").filter(
        "first_version IS NULL OR version > first_version"
    )
    return get_latest_versions(
        snapshot.unionByName(newer_edits.drop("first_version")), "version"
    )
