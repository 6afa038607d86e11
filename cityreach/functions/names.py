"""Convert place names to file and directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    format_string,
    lit,
    lower,
    replace,
    split,
    substring_index,
    transform,
    try_url_decode,
    when,
)

# Characters that allow path traversal, break a Hadoop path or act as a glob, plus the escape character itself.
_UNSAFE_CHAR_PATTERN = r"[%/\\:*?\[\]{}\p{Cntrl}]"
# File readers treat names with these prefixes as hidden and skip them.
_HIDDEN_FILE_PREFIXES = (".", "_")
_EMPTY_NAME_PLACEHOLDER = "%"


def extract_town_name(place_name: Column) -> Column:
    """Return the part of a place name before the first comma, without trimming it."""
    return substring_index(place_name, ",", 1)


def output_prefix(place_name: Column) -> Column:
    """Return a city's output file prefix, which is its lowercase town name."""
    return lower(extract_town_name(place_name))


def escape_name(name: Column) -> Column:
    """Percent-encode unsafe characters so that any string becomes a single, non-hidden path segment."""

    def escape_char(char: Column, index: Column) -> Column:
        is_unsafe = char.rlike(_UNSAFE_CHAR_PATTERN) | (
            (index == 0) & char.isin(*_HIDDEN_FILE_PREFIXES)
        )
        return when(is_unsafe, format_string("%%%02X", F.ascii(char))).otherwise(char)

    return when(name == "", _EMPTY_NAME_PLACEHOLDER).otherwise(
        array_join(transform(split(name, ""), escape_char), "")
    )


def unescape_name(segment: Column) -> Column:
    """Reverse ``escape_name``. Segments that cannot be decoded are returned unchanged."""
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(segment == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        coalesce(decoded, segment)
    )
