"""Transform raw map features and street edges into the flat tables used by the analysis."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    size,
    when,
)

from cityreach.functions.geometry import (
    LINE_TYPE,
    has_bad_vertex,
    is_usable,
    line_length,
)
from cityreach.functions.numbers import parse_unsigned_decimal
from cityreach.functions.projection import project_line, project_shapes
from cityreach.functions.reuse import built_once
from cityreach.functions.tags import resolve_tags
from cityreach.functions.years import AS_OF_YEAR, extract_construction_year
from cityreach.operators.shapes import explode_segments, measure_shapes
from cityreach.operators.skew import repartition_small_scan

FEATURE_KEY = ["city_id", "feature_id"]


class LayerRule(NamedTuple):
    """Assigns a feature to ``layer`` if its ``key`` tag is in ``values``, or is non-null when ``values`` is empty."""

    layer: str
    key: str
    values: tuple[str, ...] = ()


# Tag rules keyed by name. For stops, the rule name is also the transport mode.
LAYER_RULES = {
    "building": LayerRule("building", "building"),
    "bus": LayerRule("stop", "highway", ("bus_stop",)),
    "train": LayerRule("stop", "railway", ("station",)),
    "tram": LayerRule("stop", "railway", ("tram_stop",)),
    "subway": LayerRule("stop", "railway", ("subway_entrance",)),
    "landuse": LayerRule(
        "green", "landuse", ("park", "forest", "recreation_ground", "meadow")
    ),
    "leisure": LayerRule("green", "leisure", ("park", "garden")),
}
LAYERS = ("building", "stop", "green")
MODES = tuple(name for name, rule in LAYER_RULES.items() if rule.layer == "stop")
DEFAULT_STREET_WIDTH = 5.0


def with_tags(features: DataFrame) -> DataFrame:
    """Normalize tags from either input format into a single ``tags`` map and drop ``tags_text``."""
    other_columns = [
        name for name in features.columns if name not in ("tags", "tags_text")
    ]
    # Unlike a projection, a generator is not inlined into each tag filter, so the text is parsed only once.
    return features.select(*other_columns, explode(array(resolve_tags())).alias("tags"))


def explode_tags(features: DataFrame) -> DataFrame:
    """Return one row per feature and non-null tag, with its ``origin`` ("map" or "text"). Does not deduplicate."""
    origin = when(col("tags").isNull(), "text").otherwise("map")
    return (
        with_tags(features.withColumn("origin", origin))
        .select(*FEATURE_KEY, explode("tags").alias("tag_key", "tag_value"), "origin")
        .filter("tag_value IS NOT NULL")
    )


@built_once
def rules_met(*layers: str) -> Column:
    """Return an array with the names of the rules in the given layers that match ``tags``."""
    rule_matches = []
    for name, rule in LAYER_RULES.items():
        if rule.layer in layers:
            tag_value = col("tags")[rule.key]
            rule_matches.append(
                when(
                    (
                        tag_value.isin(*rule.values)
                        if rule.values
                        else tag_value.isNotNull()
                    ),
                    name,
                ).otherwise("")
            )
    return array_remove(array(*rule_matches), "")


def project_layer_features(features: DataFrame, *layers: str) -> DataFrame:
    """Return usable features in ``layers`` with ``tags``, ``rules`` and projected ``shapes``. Does not deduplicate."""
    return (
        with_tags(repartition_small_scan(features, *FEATURE_KEY))
        .withColumn("rules", rules_met(*layers))
        # A single conditional short-circuits, so vertices are validated only for features that match a layer.
        .filter(when(size("rules") == 0, False).otherwise(is_usable()))
        .withColumn("shapes", project_shapes())
    )


def locate_features(
    features: DataFrame, *layers: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return one row per usable feature in ``layers``: ``rules``, ``year_built``, ``area``, centroid ``x``, ``y``."""
    year_built = (
        extract_construction_year(as_of_year)
        if "building" in layers
        else lit(None).cast("int")
    )
    projected_features = project_layer_features(features, *layers).withColumn(
        "year_built", year_built
    )
    return measure_shapes(
        projected_features.select(
            *FEATURE_KEY, "rules", "year_built", "geom_type", "shapes"
        )
    ).drop("length")


def extract_buildings(located_features: DataFrame) -> DataFrame:
    """Extract buildings from located features."""
    return _extract_layer(
        located_features, "building", x="bldg_x", y="bldg_y", area="building_area"
    ).drop("rule")


def extract_stops(located_features: DataFrame) -> DataFrame:
    """Extract stops from located features, one row per stop and transport mode."""
    return _extract_layer(
        located_features, "stop", rule="transport_mode", x="stop_x", y="stop_y"
    )


def extract_green_spaces(located_features: DataFrame) -> DataFrame:
    """Extract green spaces from located features, one row per green space and matching ``rule``."""
    return _extract_layer(
        located_features, "green", area="green_area", x="green_x", y="green_y"
    )


def measure_streets(edges: DataFrame) -> DataFrame:
    """Add the projected ``line``, ``street_length``, ``stated_width`` (if parseable) and ``street_width``.

    ``line`` and ``street_length`` are null for edges with missing geometry or an invalid vertex.
    """
    return (
        edges.withColumn(
            "line", when(~has_bad_vertex("geometry"), project_line("geometry"))
        )
        .withColumn("stated_width", parse_unsigned_decimal("width"))
        .withColumn("street_length", line_length("line"))
        .withColumn("street_width", coalesce("stated_width", lit(DEFAULT_STREET_WIDTH)))
    )


def explode_street_segments(edges: DataFrame) -> DataFrame:
    """Explode edges into segments from (``ax``, ``ay``) to (``bx``, ``by``), dropping zero-length segments."""
    lines = measure_streets(edges).withColumns(
        {"ring": col("line"), "geom_type": lit(LINE_TYPE)}
    )
    return explode_segments(lines).filter("ax != bx OR ay != by")


def _extract_layer(
    located_features: DataFrame, layer: str, **column_renames: str
) -> DataFrame:
    in_layer = col("rule").isin(
        [name for name, rule in LAYER_RULES.items() if rule.layer == layer]
    )
    return (
        located_features.withColumn("rule", explode("rules"))
        .filter(in_layer)
        .drop("rules")
        .withColumnsRenamed(column_renames)
    )
