"""Update stored tables incrementally from map edits instead of reloading whole cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from cityreach.domain.access import STOP_MAX_DISTANCE, get_served_buildings
from cityreach.domain.features import FEATURE_KEY, extract_buildings, extract_stops
from cityreach.domain.versions import (
    split_by_arrival_time,
    edits_to_versions,
    is_live,
    locate_versions,
    snapshot_to_versions,
    get_superseding_versions,
    get_latest_versions,
)
from cityreach.functions.geometry import cell_of, cells_near, vertex_count
from cityreach.functions.tags import drop_null_tags
from cityreach.operators.search import DISTANCE_TOLERANCE
from cityreach.operators.skew import broadcast_if_small, lookup_table
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize, materialize_with, output_folder
from cityreach.sources.tables import StoredTable

# Distance differences within this tolerance, in metres, are not reported as changes.
_CHANGE_TOLERANCE = 0.001


def merge_feature_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the edits into the ``current_features`` table, split into ``batches`` by arrival time.

    The table is initialised from the map features. Deleted features are kept as tombstones so that a late-arriving
    older edit cannot restore them. Returns the live features with their latest version, tag count and vertex count.
    """
    features, edits = read_inputs(spark, data_dir, "map_features", "feature_edits")
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/current_features", FEATURE_KEY
    )
    if not table.exists():
        table.replace(get_latest_versions(snapshot_to_versions(features)))
    for batch in split_by_arrival_time(edits, batches):
        apply_edits(table, batch)
    count_columns = (
        size(drop_null_tags()).alias("tag_count"),
        vertex_count().alias("vertex_count"),
    )
    return (
        table.read()
        .filter(is_live())
        .select(*FEATURE_KEY, "version", "edit_id", "geom_type", *count_columns)
    )


def apply_edits(table: StoredTable, edits: DataFrame) -> None:
    """Upsert only the edits that supersede the stored versions, so applying a batch is idempotent."""
    table.merge(
        get_superseding_versions(
            table.read(matching=edits.select(*FEATURE_KEY)), edits_to_versions(edits)
        )
    )


def refresh_transport_access(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``transport_access`` table from the edits and return the changed buildings.

    A building is reported as "added", "removed" or "changed" even if only the stops around it were edited. The first
    run stores a baseline from the unedited map. Measured features are persisted in ``placed_features``, so a refresh
    measures only the edits and recomputes access only for the buildings that new edits can affect.
    """
    features, edits = read_inputs(spark, data_dir, "map_features", "feature_edits")
    output_dir = output_folder(spark, output_dir)
    feature_table = StoredTable(spark, f"{output_dir}/placed_features", FEATURE_KEY)
    access_table = StoredTable(spark, f"{output_dir}/transport_access", FEATURE_KEY)
    if not feature_table.exists():
        feature_table.replace(
            locate_versions(snapshot_to_versions(features), "building", "stop")
        )
    existing = feature_table.read()
    if not access_table.exists():
        access_table.replace(
            _compute_transport_access(
                extract_buildings(existing), extract_stops(existing)
            )
        )

    incoming = locate_versions(edits_to_versions(edits), "building", "stop")
    edited, stats = materialize_with(
        get_superseding_versions(
            feature_table.read(matching=edits.select(*FEATURE_KEY)), incoming
        ),
        rows=count("*"),
    )
    edited_keys = broadcast_if_small(edited.select(*FEATURE_KEY), stats["rows"])
    unedited = existing.join(edited_keys, FEATURE_KEY, "left_anti")
    stops = materialize(extract_stops(unedited.unionByName(edited)))
    changed_stops = extract_stops(
        existing.join(edited_keys, FEATURE_KEY, "left_semi").unionByName(edited)
    )
    affected_by_stops = _find_affected_buildings(
        changed_stops, extract_buildings(unedited), extract_stops(unedited)
    )
    affected = materialize(affected_by_stops.unionByName(extract_buildings(edited)))

    refresh_keys = affected.select(*FEATURE_KEY).union(edited.select(*FEATURE_KEY))
    old = access_table.read(matching=refresh_keys).toDF(
        *FEATURE_KEY, "old_distance", "old_modes"
    )
    new = _compute_transport_access(affected, stops).toDF(
        *FEATURE_KEY, "new_distance", "new_modes"
    )
    changes = materialize(
        old.join(new, FEATURE_KEY, "full").filter(
            "NOT (old_distance <=> new_distance AND old_modes <=> new_modes)"
        )
    )
    new_values = (
        "new_distance AS nearest_distance",
        "new_modes AS nearby_modes",
        "new_modes IS NULL AS removed",
    )
    access_table.merge(changes.selectExpr(*FEATURE_KEY, *new_values))
    # Commit the edits last, so they are reprocessed if the run fails between the two commits.
    feature_table.merge(edited)
    return _filter_significant_changes(changes)


def _compute_transport_access(buildings: DataFrame, stops: DataFrame) -> DataFrame:
    return get_served_buildings(
        buildings.select(*FEATURE_KEY, "bldg_x", "bldg_y"), stops
    ).drop("bldg_x", "bldg_y")


def _find_affected_buildings(
    changed_stops: DataFrame, buildings: DataFrame, unchanged_stops: DataFrame
) -> DataFrame:
    """Return the buildings in grid cells within range of a changed stop's old or new position.

    A city with no unchanged stops may have gained its first stop or lost its last, which affects all its buildings.
    """
    margin = STOP_MAX_DISTANCE + DISTANCE_TOLERANCE
    cells = changed_stops.select(
        "city_id",
        cells_near("stop_x", margin, STOP_MAX_DISTANCE).alias("square_x"),
        cells_near("stop_y", margin, STOP_MAX_DISTANCE).alias("square_y"),
    )
    affected_cells = lookup_table(cells.distinct().withColumn("is_reached", lit(True)))
    full_refresh_cities = (
        changed_stops.select("city_id")
        .distinct()
        .subtract(unchanged_stops.select("city_id").distinct())
    )
    building_cell = {
        "square_x": cell_of("bldg_x", STOP_MAX_DISTANCE),
        "square_y": cell_of("bldg_y", STOP_MAX_DISTANCE),
    }
    return (
        buildings.withColumns(building_cell)
        .join(affected_cells, cells.columns, "left")
        .join(
            lookup_table(full_refresh_cities.withColumn("is_whole_city", lit(True))),
            "city_id",
            "left",
        )
        .filter("is_reached OR is_whole_city")
        .select(*buildings.columns)
    )


def _filter_significant_changes(changes: DataFrame) -> DataFrame:
    value_columns = [
        col(name) for name in ("old_distance", "new_distance", "old_modes", "new_modes")
    ]
    old_distance, new_distance, old_modes, new_modes = value_columns
    is_negligible = (old_modes == new_modes) & (
        F.abs(new_distance - old_distance) <= _CHANGE_TOLERANCE
    )
    kind = (
        when(old_modes.isNull(), "added")
        .when(new_modes.isNull(), "removed")
        .otherwise("changed")
    )
    return changes.filter(~is_negligible.eqNullSafe(True)).select(
        *FEATURE_KEY, kind.alias("change_kind"), *value_columns
    )
