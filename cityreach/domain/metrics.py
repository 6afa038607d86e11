"""City-level metrics. Buildings are pre-aggregated by city and year, so later steps process few rows per city."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, row_number

from cityreach.domain.access import has_green_nearby, has_transit_nearby
from cityreach.functions.numbers import safe_divide
from cityreach.functions.years import age_period, known_year

KEY_METRICS = [
    "avg_transport_distance",
    "transit_accessibility_pct",
    "green_accessibility_pct",
    "building_to_street_ratio",
]


def aggregate_by_year(results: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate building results by city, ``year_built`` and ``extra_keys`` for the metrics and age histogram."""
    return results.groupBy("city_id", "year_built", *extra_keys).agg(
        count("*").alias("buildings"),
        F.sum("building_area").alias("footprint"),
        F.sum("nearest_distance").alias("distance"),
        count("nearest_distance").alias("distances"),
        count_if(has_transit_nearby()).alias("near_transit"),
        count_if(has_green_nearby()).alias("near_green"),
        F.min("bldg_x").alias("min_x"),
        F.max("bldg_x").alias("max_x"),
        F.min("bldg_y").alias("min_y"),
        F.max("bldg_y").alias("max_y"),
    )


def summarize_cities(
    yearly_totals: DataFrame, green_spaces: DataFrame, streets: DataFrame
) -> DataFrame:
    """Compute the thirteen metrics for every city in the ``aggregate_by_year`` output.

    The green space ratio is relative to the bounding box of the buildings. The median year is exact and uses the
    lower of the two middle values for an even count.
    """
    city_window = Window.partitionBy("city_id")
    building_metrics = (
        yearly_totals.withColumn("year", known_year())
        .withColumn("dated", expr("IF(year IS NULL, 0, buildings)"))
        .withColumn(
            "past_middle",
            2 * F.sum("dated").over(city_window.orderBy("year"))
            >= F.sum("dated").over(city_window),
        )
        .groupBy("city_id")
        .agg(
            expr("sum(buildings) AS total_buildings"),
            expr("sum(footprint) AS footprint"),
            expr("sum(footprint) / sum(buildings) AS avg_building_area"),
            expr("try_divide(sum(distance), sum(distances)) AS avg_transport_distance"),
            expr(
                "100D * sum(near_transit) / sum(buildings) AS transit_accessibility_pct"
            ),
            expr("100D * sum(near_green) / sum(buildings) AS green_accessibility_pct"),
            expr("(max(max_x) - min(min_x)) * (max(max_y) - min(min_y)) AS city_area"),
            expr("100D * sum(dated) / sum(buildings) AS buildings_with_year_data_pct"),
            expr("try_divide(sum(year * dated), sum(dated)) AS avg_building_year"),
            expr("double(min(IF(past_middle, year, NULL))) AS median_building_year"),
            expr("double(min(year)) AS oldest_building_year"),
            expr("double(max(year)) AS newest_building_year"),
        )
    )
    area_totals = (
        green_spaces.selectExpr("city_id", "green_area", "0D AS street_area")
        .union(streets.selectExpr("city_id", "0D", "street_length * street_width"))
        .groupBy("city_id")
        .agg(
            F.sum("green_area").alias("green_area"),
            F.sum("street_area").alias("street_area"),
        )
    )
    return building_metrics.join(area_totals, "city_id", "left").select(
        "city_id",
        "total_buildings",
        "avg_building_area",
        "avg_transport_distance",
        "transit_accessibility_pct",
        coalesce("green_area", lit(0.0)).alias("total_green_area"),
        safe_divide("green_area", "city_area").alias("green_space_ratio"),
        "green_accessibility_pct",
        safe_divide("footprint", "street_area").alias("building_to_street_ratio"),
        "buildings_with_year_data_pct",
        "avg_building_year",
        "median_building_year",
        "oldest_building_year",
        "newest_building_year",
    )


def age_histogram(yearly_totals: DataFrame) -> DataFrame:
    """Roll up ``buildings`` per city and ``year_built`` into a ``count`` and ``percentage`` per age period.

    ``sort_order`` ranks each city's periods alphabetically. Cities whose years are all null are excluded.
    """
    city_window = Window.partitionBy("city_id")
    return (
        yearly_totals.groupBy("city_id", age_period().alias("age_period"))
        .agg(F.sum("buildings").alias("count"), count("year_built").alias("years"))
        .select(
            "city_id",
            "age_period",
            "count",
            (100.0 * col("count") / F.sum("count").over(city_window))
            .cast("float")
            .alias("percentage"),
            row_number().over(city_window.orderBy("age_period")).alias("sort_order"),
            F.sum("years").over(city_window).alias("years"),
        )
        .filter("years > 0")
        .drop("years")
    )


def count_stops_by_mode(stops: DataFrame) -> DataFrame:
    """Return each city's stop count and percentage share by mode, including stops with no nearby building."""
    total_stops = F.sum("stop_count").over(Window.partitionBy("city_id"))
    return (
        stops.groupBy("city_id", "transport_mode")
        .agg(count("*").alias("stop_count"))
        .withColumn("share_pct", 100.0 * col("stop_count") / total_stops)
    )


def count_rows_by_city(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows for every city present in any of the tables, with one count column named after each table."""
    source_keys = reduce(
        DataFrame.union,
        (
            df.select("city_id", lit(name).alias("source"))
            for name, df in tables.items()
        ),
    )
    return source_keys.groupBy("city_id").agg(
        *(count_if(col("source") == name).alias(name) for name in tables)
    )


def summarize_run(
    cities: DataFrame,
    buildings: DataFrame,
    stops: DataFrame,
    green_spaces: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Return the analysis status, input row counts and ``KEY_METRICS`` for every requested city."""
    inputs = {
        "input_buildings": buildings,
        "stop_count": stops,
        "green_count": green_spaces,
    }
    return (
        cities.select("city_id", "place_name")
        .join(count_rows_by_city(inputs), "city_id", "left")
        .join(metrics, "city_id", "left")
        .fillna(0, [*inputs, "total_buildings"])
        .selectExpr(
            "city_id",
            "place_name",
            "IF(total_buildings > 0, 'complete', 'no_buildings') AS status",
            "input_buildings",
            "total_buildings AS analyzed_buildings",
            "stop_count",
            "green_count",
            *KEY_METRICS,
        )
    )
