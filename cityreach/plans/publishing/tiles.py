"""Generate vector tiles, so that map clients load only the current viewport regardless of city size."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from cityreach.domain.access import has_green_nearby, has_transit_nearby, measure_access
from cityreach.domain.documents import build_feature_properties
from cityreach.domain.features import (
    FEATURE_KEY,
    LAYERS,
    extract_buildings,
    extract_green_spaces,
    locate_features,
    extract_stops,
)
from cityreach.functions.geometry import clip_ring, is_polygon, is_usable
from cityreach.functions.numbers import percentage_where
from cityreach.functions.projection import unproject_point, to_web_mercator_pixel
from cityreach.operators.skew import lookup_table, salt_groups, repartition_small_scan
from cityreach.session import run_concurrently
from cityreach.sources.inputs import read_input
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.site import TILE_SUFFIX, Site
from cityreach.sources.vector_tile import (
    DRAWING,
    EXTENT,
    draw,
    encode_features,
    encode_tiles,
)

_TILE_KEY = ["city_id", "zoom", "tile_x", "tile_y"]
# An overview tile has at most 32 by 32 points.
_BLOCK_PIXELS = EXTENT // 32
# Tile buffer: footprints are clipped this far outside the tile so that clipped edges are never rendered.
_MARGIN_PIXELS = 64
_SHAPES = "array<array<array<struct<x: bigint, y: bigint>>>>"


def building_vector_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_zoom: int = 10,
    max_zoom: int = 14,
    features_per_task: int = 50_000,
) -> DataFrame:
    """Publish buildings and access metrics as ``city_id=<id>/<zoom>/<x>/<y>.mvt``, and return one row per tile.

    At ``max_zoom``, which map clients overzoom, the "buildings" layer contains footprints clipped to the tile.
    At lower zoom levels the "blocks" layer aggregates them into points, keeping tiles small without dropping
    buildings: at every zoom level, the ``buildings`` counts of a city's tiles sum to its total. Dense tiles are
    encoded in parts and then concatenated.
    """
    features = read_input(spark, data_dir, "map_features")
    located = materialize(locate_features(features, *LAYERS))
    pixel_x, pixel_y = to_web_mercator_pixel(col("lon"), col("lat"), EXTENT << max_zoom)
    buildings = materialize(
        measure_access(
            extract_buildings(located),
            extract_stops(located),
            extract_green_spaces(located),
        )
        .select("*", *unproject_point("bldg_x", "bldg_y"))
        .withColumns({"pixel_x": pixel_x, "pixel_y": pixel_y})
    )
    footprints, blocks = run_concurrently(
        spark,
        lambda: _encode_tile_contents(
            _clip_footprints_to_tiles(buildings, features, max_zoom),
            "buildings",
            features_per_task,
        ),
        lambda: _encode_tile_contents(
            _aggregate_blocks(buildings, min_zoom, max_zoom),
            "blocks",
            features_per_task,
        ),
    )
    path = format_string(f"city_id=%d/%d/%d/%d{TILE_SUFFIX}", *_TILE_KEY)
    tiles = footprints.union(blocks).withColumns(
        {"path": path, "bytes": octet_length("content")}
    )
    return Site(spark, output_folder(spark, output_dir)).publish_tiles(tiles)


def _clip_footprints_to_tiles(
    buildings: DataFrame, features: DataFrame, zoom: int
) -> DataFrame:
    """Clip each footprint to every tile it intersects. A building is counted only in its centroid's tile."""

    def to_global_pixel(vertex: Column) -> Column:
        x, y = to_web_mercator_pixel(vertex.lon, vertex.lat, EXTENT << zoom)
        return struct(x.cast("double").alias("x"), y.cast("double").alias("y"))

    def to_tile_pixel(vertex: Column) -> Column:
        return struct(
            *(
                rint(vertex[axis] - col(f"tile_{axis}") * EXTENT).alias(axis)
                for axis in "xy"
            )
        )

    footprints = (
        repartition_small_scan(
            features.select(*FEATURE_KEY, "geom_type", "geometry"), *FEATURE_KEY
        )
        .filter(is_polygon() & is_usable())
        .select(
            *FEATURE_KEY,
            _transform_rings(
                "geometry", lambda ring: transform(ring, to_global_pixel)
            ).alias("shapes"),
        )
        .distinct()
    )
    unclipped = buildings.join(footprints, FEATURE_KEY, "left").withColumn(
        "is_home", lit(True)
    )
    return _clip_along_axis(_clip_along_axis(unclipped, "x"), "y").select(
        "city_id",
        lit(zoom).alias("zoom"),
        "tile_x",
        "tile_y",
        col("feature_id").alias("id"),
        col("is_home").cast("bigint").alias("buildings"),
        to_tile_pixel(expr("struct(pixel_x AS x, pixel_y AS y)")).alias("centre"),
        _transform_rings("shapes", lambda ring: transform(ring, to_tile_pixel)).alias(
            "shapes"
        ),
        struct(
            col("feature_id").cast("string").alias("id"), *build_feature_properties()
        ).alias("properties"),
    )


def _clip_along_axis(footprints: DataFrame, axis: str) -> DataFrame:
    """Clip ``shapes`` along one axis to each tile column or row spanned by the geometry and its centroid."""
    tile = col(f"tile_{axis}")
    centroid = when(col("is_home"), col(f"pixel_{axis}"))
    coords = flatten(flatten("shapes"))[axis]
    bounds = {
        "first": least(centroid, array_min(coords)),
        "last": greatest(centroid, array_max(coords)),
    }
    clipped = col("shapes")
    for limit, side in (
        (tile * EXTENT - _MARGIN_PIXELS, 1),
        ((tile + 1) * EXTENT + _MARGIN_PIXELS, -1),
    ):
        clipped = _transform_rings(
            clipped, partial(clip_ring, axis=axis, limit=limit, side=side)
        )
    return (
        footprints.withColumns(
            {name: _tile_index(pixel) for name, pixel in bounds.items()}
        )
        .withColumn(f"tile_{axis}", explode(sequence("first", "last")))
        .withColumn(
            "shapes",
            when(col("first") == col("last"), col("shapes")).otherwise(clipped),
        )
        .withColumn("is_home", _tile_index(centroid).eqNullSafe(tile))
    )


def _aggregate_blocks(
    buildings: DataFrame, min_zoom: int, footprint_zoom: int
) -> DataFrame:
    """Aggregate buildings into one point per tile block at each zoom level below ``footprint_zoom``."""
    x, y = col("x"), col("y")
    block_id = floor(x % EXTENT / _BLOCK_PIXELS) * EXTENT + floor(
        y % EXTENT / _BLOCK_PIXELS
    )
    return (
        buildings.withColumn(
            "zoom",
            explode(lit(list(range(min_zoom, footprint_zoom))).cast("array<int>")),
        )
        .withColumn("halvings", footprint_zoom - col("zoom"))
        .selectExpr(
            "*",
            "shiftright(pixel_x, halvings) AS x",
            "shiftright(pixel_y, halvings) AS y",
        )
        .withColumns(
            {"tile_x": _tile_index(x), "tile_y": _tile_index(y), "id": block_id}
        )
        .groupBy(*_TILE_KEY, "id")
        .agg(
            count("*").alias("buildings"),
            struct(floor(avg(x % EXTENT)), floor(avg(y % EXTENT))).alias("centre"),
            struct(
                count("*").alias("buildings"),
                avg("nearest_distance").alias("transit_distance"),
                percentage_where(has_transit_nearby()).alias("transit_pct"),
                percentage_where(has_green_nearby()).alias("green_pct"),
                avg("year_built").alias("year_built"),
            ).alias("properties"),
        )
        .withColumn("shapes", lit(None))
    )


def _tile_index(pixel: Column) -> Column:
    return floor(pixel / EXTENT)


def _transform_rings(
    shapes: Column | str, transform_fn: Callable[[Column], Column]
) -> Column:
    return transform(
        shapes, lambda shape: transform(shape, lambda ring: transform_fn(ring))
    )


def _encode_tile_contents(
    df: DataFrame, layer: str, features_per_task: int
) -> DataFrame:
    """Encode each tile's features into ``content``, along with its ``features`` and ``buildings`` counts."""
    property_keys = df.schema["properties"].dataType.names

    def encode_tile_batch(features: pa.Array) -> pa.Array:
        return encode_tiles(layer, property_keys, features)

    shapes = coalesce(col("shapes").cast(_SHAPES), array())
    geometry = arrow_udf(draw, DRAWING)(
        concat(shapes, array(array(array("centre"))).cast(_SHAPES))
    )
    value_count = sum(
        isnotnull(col("properties")[key]).cast("int") for key in property_keys
    )
    encoded = df.select(
        *_TILE_KEY,
        "id",
        "buildings",
        "properties",
        geometry.alias("drawing"),
        value_count.alias("values"),
    )
    encoded = materialize(encoded).filter("drawing.is_polygon OR buildings > 0")
    encoded = salt_groups(encoded, _TILE_KEY, "id", features_per_task)

    # Features index into the tile's value table, so offset by the values of earlier parts, then of earlier features.
    part_key = [*_TILE_KEY, "part"]
    total_values = F.sum("values")
    part_offset = total_values.over(
        Window.partitionBy(*_TILE_KEY).orderBy("part")
    ) - col("values")
    parts = (
        encoded.groupBy(*part_key)
        .agg(total_values.alias("values"))
        .select(*part_key, part_offset.alias("before_part"))
    )
    value_offset = (
        col("before_part")
        + total_values.over(Window.partitionBy(*part_key).orderBy("id"))
        - col("values")
    )
    building_count = F.sum("buildings").alias("buildings")
    return (
        encoded.join(lookup_table(parts.filter("before_part > 0")), part_key, "left")
        .fillna(0, ["before_part"])
        .withColumn("earlier", value_offset)
        .withColumn(
            "bytes",
            arrow_udf(encode_features, "binary")("drawing", "properties", "earlier"),
        )
        .groupBy(*part_key)
        .agg(
            count("*").alias("features"),
            building_count,
            _concat_bytes_ordered_by("id").alias("bytes"),
        )
        .groupBy(*_TILE_KEY)
        .agg(
            F.sum("features").alias("features"),
            building_count,
            _concat_bytes_ordered_by("part").alias("bytes"),
        )
        .withColumns(
            {
                "layer": lit(layer),
                "content": arrow_udf(encode_tile_batch, "binary")("bytes"),
            }
        )
        .select(*_TILE_KEY, "layer", "features", "buildings", "content")
    )


def _concat_bytes_ordered_by(order_col: str) -> Column:
    return expr(f"listagg(bytes) WITHIN GROUP (ORDER BY {order_col})")
