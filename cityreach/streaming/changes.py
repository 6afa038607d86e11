"""Per-edit streaming jobs: access metrics for edited buildings, and detection of opened, closed or moved stops."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    inline,
    size,
    struct,
    transform,
    when,
)

from cityreach.domain.access import ACCESS_COLUMNS, measure_access
from cityreach.domain.features import FEATURE_KEY, extract_buildings, rules_met
from cityreach.domain.versions import (
    edits_to_versions,
    build_version_history,
    locate_versions,
    snapshot_to_versions,
)
from cityreach.functions.geometry import distance
from cityreach.operators.ranking import with_lead_value
from cityreach.operators.skew import lookup_table
from cityreach.session import run_concurrently
from cityreach.sources.inputs import empty_table, read_input, read_inputs
from cityreach.sources.scratch import materialize, materialize_with, output_folder
from cityreach.sources.tables import StoredTable, store
from cityreach.streaming.feeds import (
    BATCHES,
    process_available_batches,
    read_input_stream,
)

# Displacement in metres above which a stop counts as moved. Smaller shifts are treated as mapping corrections.
MOVE_THRESHOLD = 100


def stream_building_access(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Append transit and green space access metrics once for each edit that creates or modifies a building.

    The first batch of a run writes stops and green spaces partitioned by city, so each batch reads only the
    partitions it needs.
    """
    work_dir = f"{output_folder(spark, output_dir)}/building_access"
    sources = read_inputs(spark, data_dir, "transport_stops", "green_spaces")
    table = StoredTable(spark, f"{work_dir}/table", partition_by=())

    @cache
    def partition_sources() -> list[DataFrame]:
        return run_concurrently(
            spark, *(partial(store, df, output_folder(spark, None)) for df in sources)
        )

    def compute_access(edits: DataFrame) -> DataFrame:
        buildings = extract_buildings(
            locate_versions(edits_to_versions(edits), "building")
        )
        locations, batch_stats = materialize_with(
            buildings.select("edit_id", *FEATURE_KEY, "bldg_x", "bldg_y"),
            cities=collect_set("city_id"),
        )
        stops, green_spaces = (
            df.filter(col("city_id").isin(*batch_stats["cities"]))
            for df in partition_sources()
        )
        return measure_access(locations, stops, green_spaces).select(
            "edit_id", *FEATURE_KEY, *ACCESS_COLUMNS
        )

    edit_stream = read_input_stream(spark, "feature_edits", data_dir, work_dir, batches)
    building_edits = edit_stream.filter(size(rules_met("building")) > 0).dropDuplicates(
        ["edit_id"]
    )
    process_available_batches(
        building_edits,
        work_dir,
        lambda edits, label: table.append(compute_access(edits), label),
    )
    return (
        table.read()
        if table.exists()
        else compute_access(empty_table(spark, edit_stream.schema))
    )


def stream_stop_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Report edits where a stop "opened", "closed" or "moved" relative to its previous version, per transport mode.

    A late version changes the baseline for its successor, so every version is logged (only its number and timestamp
    if it is not a stop). Each batch reads the history of the affected features from their city partitions and
    recomputes the reports for those that have ever been stops.
    """
    work_dir = f"{output_folder(spark, output_dir)}/stop_changes"
    versions = StoredTable(spark, f"{work_dir}/versions", FEATURE_KEY)
    reports = StoredTable(
        spark, f"{work_dir}/table", [*FEATURE_KEY, "version"], partition_by=()
    )
    snapshot = snapshot_to_versions(read_input(spark, data_dir, "map_features"))
    versions.replace(locate_versions(snapshot, "stop"), label="snapshot")

    def process_batch(edits: DataFrame, label: str) -> None:
        versions.append(locate_versions(edits_to_versions(edits), "stop"), label)
        affected_versions = materialize(
            versions.read(matching=edits.select(*FEATURE_KEY))
        )
        stop_keys = (
            affected_versions.filter("size(rules) > 0").select(*FEATURE_KEY).distinct()
        )
        stop_versions = affected_versions.join(
            lookup_table(stop_keys), FEATURE_KEY, "left_semi"
        )
        reports.merge(_build_change_reports(stop_versions), label)

    process_available_batches(
        read_input_stream(spark, "feature_edits", data_dir, work_dir, batches),
        work_dir,
        process_batch,
    )
    change_reports = (
        reports.read() if reports.exists() else _build_change_reports(versions.read())
    )
    return change_reports.select(
        *FEATURE_KEY, "version", inline("changes"), "edited_at"
    )


def _build_change_reports(version_log: DataFrame) -> DataFrame:
    """Return each edited version with its ``changes`` array. An empty array retracts any previous report."""
    versions = build_version_history(
        version_log.filter("edit_id IS NULL"), version_log.filter("edit_id IS NOT NULL")
    )
    old_modes = coalesce("old.rules", array())
    displacement = distance("x", "y", "old.x", "old.y")

    def classify_change(mode: Column) -> Column:
        kind = (
            when(~array_contains(old_modes, mode), "opened")
            .when(~array_contains("rules", mode), "closed")
            .when(displacement > MOVE_THRESHOLD, "moved")
        )
        moved_distance = when(kind == "moved", displacement)
        return struct(
            mode.alias("transport_mode"),
            kind.alias("change_kind"),
            moved_distance.alias("moved_distance"),
        )

    changes = F.filter(
        transform(array_union("rules", old_modes), classify_change),
        lambda c: c.change_kind.isNotNull(),
    )
    return (
        with_lead_value(
            versions,
            FEATURE_KEY,
            "version",
            struct("rules", "x", "y"),
            "old",
            descending=True,
        )
        .filter("edit_id IS NOT NULL")
        .select(*FEATURE_KEY, "version", changes.alias("changes"), "edited_at")
    )
