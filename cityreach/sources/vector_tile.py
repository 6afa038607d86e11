"""Vectorized encoder for single-layer vector tiles (Mapbox Vector Tile specification 2.1).

Layer fields may appear in any order, so each feature is encoded independently, followed by its property values.
A tile is built by concatenating those bytes and wrapping them in a layer message.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EXTENT = 4096
DRAWING = "struct<is_polygon: boolean, commands: binary>"

# Protobuf field numbers, geometry types and geometry command IDs from the specification.
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING = 1
_VALUE_DOUBLE = 3
_VALUE_INTEGER = 6
_POINT, _POLYGON = 1, 3
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7


def draw(features: pa.Array) -> pa.Array:
    """Encode each feature's geometry as a ``DRAWING`` struct.

    A feature is a list of shapes in tile pixels, the last of which contains only its centre point. Exterior rings
    are wound clockwise and holes counter-clockwise. A feature with zero area is encoded as a point at its centre.
    """
    shapes = features.flatten()
    rings = features.flatten().flatten()
    shape_to_feature, ring_to_shape, vertex_to_ring = map(
        _parent_indices, (features, shapes, rings)
    )
    coords = np.stack([axis.to_numpy() for axis in rings.flatten().flatten()], axis=1)

    ring_sizes = np.bincount(vertex_to_ring, minlength=len(rings))
    ring_start = (np.cumsum(ring_sizes) - ring_sizes)[vertex_to_ring]
    offset = np.arange(len(coords)) - ring_start
    prev_coords = coords[ring_start + (offset - 1) % ring_sizes[vertex_to_ring]]
    area = np.bincount(
        vertex_to_ring,
        prev_coords[:, 0] * coords[:, 1] - coords[:, 0] * prev_coords[:, 1],
        len(rings),
    )
    winding = np.where(np.diff(ring_to_shape, prepend=-1) > 0, 1, -1)
    is_valid_ring = (area != 0) & (
        np.bincount(ring_to_shape, winding * np.abs(area))[ring_to_shape] > 0
    )
    is_polygon = (
        np.bincount(shape_to_feature[ring_to_shape], is_valid_ring, len(features)) > 0
    )

    vertex_to_feature = shape_to_feature[ring_to_shape[vertex_to_ring]]
    is_point = (np.diff(vertex_to_feature, append=len(features)) > 0) & ~is_polygon[
        vertex_to_feature
    ]
    order = ring_start + np.where(
        (area * winding < 0)[vertex_to_ring],
        ring_sizes[vertex_to_ring] - 1 - offset,
        offset,
    )
    order = order[
        (
            is_point
            | is_valid_ring[vertex_to_ring] & (coords != prev_coords).any(axis=1)
        )[order]
    ]
    commands = _encode_commands(
        coords[order], vertex_to_ring[order], vertex_to_feature[order]
    )
    return pa.StructArray.from_arrays(
        [pa.array(is_polygon), commands], ["is_polygon", "commands"]
    )


def encode_features(
    drawings: pa.Array, properties: pa.Array, earlier_values: pa.Array
) -> pa.Array:
    """Encode each feature followed by its non-null property values.

    ``earlier_values`` is each feature's offset into the tile's value table.
    """
    columns = properties.flatten()
    is_present = np.stack(
        [column.is_valid().to_numpy(zero_copy_only=False) for column in columns], axis=1
    )
    value_indices = (
        earlier_values.to_numpy()[:, None] + np.cumsum(is_present, axis=1) - 1
    )
    tags = np.stack(
        [np.nonzero(is_present)[1], value_indices[is_present]], axis=1
    ).ravel()
    is_polygon, commands = drawings.flatten()
    feature = _concat_bytes(
        _encode_bytes_field(
            _FEATURE_TAGS, _encode_varints(tags, 2 * is_present.sum(axis=1))
        ),
        _encode_varint_field(
            _FEATURE_TYPE, pc.if_else(is_polygon, _POLYGON, _POINT).to_numpy()
        ),
        _encode_bytes_field(_FEATURE_GEOMETRY, commands),
    )
    values = (
        pc.if_else(
            column.is_valid(),
            _encode_bytes_field(_LAYER_VALUE, _encode_values(column)),
            b"",
        )
        for column in columns
    )
    return _concat_bytes(_encode_bytes_field(_LAYER_FEATURE, feature), *values)


def encode_tiles(layer_name: str, keys: Sequence[str], features: pa.Array) -> pa.Array:
    """Encode complete tiles from their concatenated features. ``keys`` lists the property names."""
    header = [
        *_encode_varint_field(_LAYER_VERSION, np.array([2])),
        *_encode_varint_field(_LAYER_EXTENT, np.array([EXTENT])),
        *_encode_bytes_field(_LAYER_NAME, pa.array([layer_name], pa.binary())),
        *_encode_bytes_field(_LAYER_KEY, pa.array(keys, pa.binary())),
    ]
    return _encode_bytes_field(_TILE_LAYER, _concat_bytes(*header, features))


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _encode_commands(
    coords: np.ndarray, vertex_to_ring: np.ndarray, vertex_to_feature: np.ndarray
) -> pa.Array:
    """Encode each feature's vertices as geometry commands, ring by ring."""
    is_first = np.diff(vertex_to_ring, prepend=-1) != 0
    is_last = np.diff(vertex_to_ring, append=-1) != 0
    is_second = np.roll(is_first, 1) & ~is_first
    cursor = np.where(
        (np.diff(vertex_to_feature, prepend=-1) == 0)[:, None],
        np.roll(coords, 1, axis=0),
        0,
    )
    command = np.where(
        is_first,
        _MOVE_TO | 1 << 3,
        _LINE_TO | (np.bincount(vertex_to_ring)[vertex_to_ring] - 1) << 3,
    )
    values = np.column_stack(
        [
            command,
            _encode_zigzag(coords - cursor),
            np.full(len(coords), _CLOSE_PATH | 1 << 3),
        ]
    )
    is_used = np.column_stack(
        [is_first | is_second, np.ones(coords.shape, bool), is_last & ~is_first]
    )
    return _encode_varints(
        values[is_used], np.bincount(vertex_to_feature, is_used.sum(axis=1)).astype(int)
    )


def _encode_values(column: pa.Array) -> pa.Array:
    if pa.types.is_integer(column.type):
        return _encode_varint_field(
            _VALUE_INTEGER,
            _encode_zigzag(column.fill_null(0).to_numpy().astype(np.int64)),
        )
    if pa.types.is_float64(column.type):
        return _concat_bytes(
            bytes([_VALUE_DOUBLE << 3 | 1]),
            column.fill_null(0).view(pa.binary(8)).cast(pa.binary()),
        )
    return _encode_bytes_field(_VALUE_STRING, column.fill_null("").cast(pa.binary()))


def _encode_zigzag(values: np.ndarray) -> np.ndarray:
    return values << 1 ^ values >> 63


def _encode_varint_field(field_number: int, values: np.ndarray) -> pa.Array:
    return _concat_bytes(bytes([field_number << 3]), _encode_varints(values))


def _encode_bytes_field(field_number: int, payloads: pa.Array) -> pa.Array:
    return _concat_bytes(
        bytes([field_number << 3 | 2]),
        _encode_varints(pc.binary_length(payloads).to_numpy()),
        payloads,
    )


def _concat_bytes(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_varints(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Encode ``values`` as base-128 varints: one per row, or ``counts[i]`` packed into row ``i``."""
    shifted = values.astype(np.uint64)[:, None] >> np.arange(0, 64, 7, dtype=np.uint64)
    has_continuation = shifted > 0x7F
    is_used = shifted > 0
    is_used[:, 0] = True
    data = (shifted.astype(np.uint8) & 0x7F | has_continuation.astype(np.uint8) << 7)[
        is_used
    ]
    offsets = np.append(0, np.cumsum(is_used.sum(axis=1))).astype(np.int32)
    if counts is not None:
        offsets = offsets[np.append(0, np.cumsum(counts))]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
