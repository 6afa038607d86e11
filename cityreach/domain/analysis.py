"""The four flat input tables for a set of cities, and the results and metrics derived from them."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.domain.access import compute_served_building_access
from cityreach.domain.features import (
    extract_buildings,
    extract_green_spaces,
    extract_stops,
)
from cityreach.domain.metrics import summarize_cities, summarize_run, aggregate_by_year
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_input, read_inputs, read_optional_input

FLAT_TABLES = ("buildings", "transport_stops", "green_spaces", "streets")


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat tables and compute building-level results, for jobs that do not need the streets table."""
    return compute_served_building_access(
        *read_inputs(spark, data_dir, "buildings", "transport_stops", "green_spaces")
    )


def streets_by_width(streets: DataFrame) -> DataFrame:
    """Sum street length by city and width. The metrics need only these totals."""
    return streets.groupBy("city_id", "street_width").agg(
        F.sum("street_length").alias("street_length")
    )


@dataclass(frozen=True)
class FlatTables:
    """Input tables for one analysis run."""

    buildings: DataFrame
    transport_stops: DataFrame
    green_spaces: DataFrame
    streets: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, allow_missing: bool = False
    ) -> "FlatTables":
        """Read the tables. With ``allow_missing``, treat any unreadable table except ``buildings`` as empty."""
        if not allow_missing:
            return cls(*read_inputs(spark, data_dir, *FLAT_TABLES))
        buildings = read_input(spark, data_dir, "buildings")
        read_optional = partial(read_optional_input, spark, data_dir)
        optional_tables = run_concurrently(
            spark,
            lambda: read_optional("transport_stops"),
            lambda: read_optional("green_spaces"),
            lambda: read_optional("streets", streets_by_width),
        )
        return cls(buildings, *optional_tables)

    @classmethod
    def from_map(cls, located_features: DataFrame, streets: DataFrame) -> "FlatTables":
        """Build the tables from located features and measured streets, using ``feature_id`` as ``building_id``."""
        buildings = extract_buildings(located_features).withColumnRenamed(
            "feature_id", "building_id"
        )
        return cls(
            buildings,
            extract_stops(located_features),
            extract_green_spaces(located_features),
            streets,
        )

    def results(self) -> DataFrame:
        """Compute the building-level results."""
        return compute_served_building_access(
            self.buildings, self.transport_stops, self.green_spaces
        )

    def metrics(self, yearly_totals: DataFrame | None = None) -> DataFrame:
        """Compute the city-level metrics, reusing precomputed ``aggregate_by_year`` output if provided."""
        yearly_totals = (
            aggregate_by_year(self.results())
            if yearly_totals is None
            else yearly_totals
        )
        return summarize_cities(yearly_totals, self.green_spaces, self.streets)

    def summary(self, cities: DataFrame, metrics: DataFrame) -> DataFrame:
        """Return the status, row counts and key metrics for each city."""
        return summarize_run(
            cities, self.buildings, self.transport_stops, self.green_spaces, metrics
        )
