"""Monthly transit metrics, computed with one full proximity search plus incremental searches for the edits.

Months are indexed from 0. A feature version is valid from month ``since`` (inclusive) to ``until`` (exclusive).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    sort_array,
    unix_date,
)

from cityreach.domain.access import (
    STOP_NEARBY_RADIUS,
    STOP_MAX_DISTANCE,
    has_transit_nearby,
    measure_access,
    to_stop_sites,
)
from cityreach.domain.features import FEATURE_KEY, extract_buildings, extract_stops
from cityreach.domain.versions import (
    edits_to_versions,
    locate_versions,
    version_precedence_order,
    snapshot_to_versions,
    get_latest_versions,
)
from cityreach.functions.dates import utc_month
from cityreach.functions.geometry import cell_of
from cityreach.operators.grid import GridConfig
from cityreach.operators.proximity import SiteLayer, sites_within, summarize_nearby
from cityreach.operators.search import DISTANCE_TOLERANCE
from cityreach.operators.skew import lookup_table
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize, materialize_with

# Sentinel epoch day for snapshot rows, which precede all edits.
_BEFORE_ALL_MONTHS = -(2**31)
# Grid cell width in metres. The impact of a changed stop is evaluated per cell rather than per building.
_CELL_SIZE = 100.0
_CELL_CIRCUMRADIUS = _CELL_SIZE * math.sqrt(0.5) + DISTANCE_TOLERANCE


def monthly_transit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's transit metrics as of the end of every UTC month that has an edit.

    A building's access is computed when it first appears, and recomputed only in months that add or remove a stop
    that could be nearby or its nearest. Each result is carried forward until the next recomputation.
    """
    features, edits = read_inputs(spark, data_dir, "map_features", "feature_edits")
    versions = snapshot_to_versions(features).union(edits_to_versions(edits))
    intervals, months = _version_validity_intervals(
        locate_versions(versions, "building", "stop")
    )
    keys = ["city_id", "month"]
    exploded_months = explode(sequence("since", col("until") - 1))
    stops = extract_stops(intervals).withColumn("month", exploded_months)
    search_intervals = build_search_intervals(
        extract_buildings(intervals), extract_stops(intervals), len(months)
    )
    aggregations = {
        "buildings": count("*"),
        "reached": count("nearest_distance"),
        "distance": F.sum("nearest_distance"),
        "near": count_if(has_transit_nearby()),
    }
    return (
        measure_access(search_intervals, stops, keys=keys)
        .groupBy("city_id", col("month").alias("since"), "until")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("month", exploded_months)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .join(stops.groupBy(*keys).agg(count("*").alias("stops")), keys, "left")
        .withColumn(
            "month_start",
            date_from_unix_date(lit(months).cast("array<int>")[col("month")]),
        )
        .selectExpr("*", "IF(stops IS NULL, buildings, reached) AS total_buildings")
        .filter("total_buildings > 0")
        .selectExpr(
            "city_id",
            "month_start",
            "total_buildings",
            "coalesce(stops, 0) AS stop_count",
            "try_divide(distance, reached) AS avg_transport_distance",
            "100D * near / total_buildings AS transit_accessibility_pct",
        )
    )


def build_search_intervals(
    buildings: DataFrame, stops: DataFrame, num_months: int
) -> DataFrame:
    """Return one row per building and interval, from ``month`` to ``until``, in which its transit access is constant.

    A permanent stop (one valid in all months) bounds the distance at which other stops can affect a cell's buildings.
    """
    cell_key = ["city_id", "x", "y"]
    is_permanent = (col("since") == 0) & (col("until") == num_months)
    buildings = buildings.withColumns(_cell_centre("bldg"))
    layers = {
        "lasting": SiteLayer(
            to_stop_sites(stops.filter(is_permanent)), STOP_MAX_DISTANCE
        )
    }
    max_distance = greatest(
        least(col("lasting_distance") + _CELL_CIRCUMRADIUS, lit(STOP_MAX_DISTANCE)),
        lit(STOP_NEARBY_RADIUS),
    )
    cells = materialize(
        summarize_nearby(buildings.select(*cell_key).distinct(), layers)
        .select(*cell_key, max_distance + 2 * _CELL_CIRCUMRADIUS)
        .toDF("city_id", "site_x", "site_y", "concern")
        .selectExpr("*", "site_x AS own_x", "site_y AS own_y")
    )
    changes = stops.filter(~is_permanent).withColumns(_cell_centre("stop"))
    changes = changes.select(
        *cell_key, explode(array("since", "until")).alias("month")
    ).distinct()
    events = (
        sites_within(changes, cells, col("concern"), GridConfig())
        .groupBy("city_id", "own_x", "own_y")
        .agg(sort_array(collect_set("month")))
        .toDF(*cell_key, "events")
    )
    since, until = col("since"), col("until")
    split_months = F.filter(
        coalesce("events", array()), lambda month: (since < month) & (month < until)
    )
    intervals = arrays_zip(
        array_prepend(split_months, since), array_append(split_months, until)
    )
    return materialize(
        buildings.join(lookup_table(events), cell_key, "left").select(
            *FEATURE_KEY, "bldg_x", "bldg_y", inline(intervals).alias("month", "until")
        )
    )


def _cell_centre(prefix: str) -> dict[str, Column]:
    return {
        axis: (cell_of(f"{prefix}_{axis}", _CELL_SIZE) + 0.5) * _CELL_SIZE
        for axis in "xy"
    }


def _version_validity_intervals(versions: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the validity intervals of located versions current at any month end, and the months as epoch days."""
    since = coalesce(unix_date(utc_month("edited_at")), lit(_BEFORE_ALL_MONTHS))
    superseding_window = (
        Window.partitionBy("feature_id", "city_id")
        .orderBy(*version_precedence_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a month's latest version can be current at its end, so the window gets one row per month even for a hot key.
    monthly_latest = get_latest_versions(versions.withColumn("since", since), "since")
    intervals, stats = materialize_with(
        monthly_latest.withColumn("until", F.min("since").over(superseding_window)),
        months=collect_set("since"),
    )
    months = sorted(set(stats["months"]) - {_BEFORE_ALL_MONTHS})
    month_index = map_from_arrays(
        lit([_BEFORE_ALL_MONTHS, *months]), lit([0, *range(len(months))])
    )
    bounds = {
        "since": month_index[col("since")],
        "until": coalesce(month_index[col("until")], lit(len(months))),
    }
    return (
        intervals.withColumns(bounds)
        .filter("since < until")
        .select(*FEATURE_KEY, *bounds, "rules", "x", "y"),
        months,
    )
