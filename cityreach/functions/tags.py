"""Normalise feature tags supplied as a map, a JSON string or separate columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    create_map,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    size,
    transform,
    when,
)

from cityreach.functions.reuse import built_once

# Match exactly one flat JSON object with single- or double-quoted strings. Spark's JSON parser alone would
# accept trailing text after the object. Possessive quantifiers prevent stack overflows on long values.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_ENTRY_PATTERN = rf"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|null|true|false|[-+.0-9eE]++)"
_FLAT_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{(?:{_ENTRY_PATTERN}(?:{_WHITESPACE_PATTERN},{_ENTRY_PATTERN})*+)?{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"


@built_once
def resolve_tags(tags: str = "tags", text: str = "tags_text") -> Column:
    """Return the tag map, falling back to tags parsed from ``text``, or null if neither is available.

    The text is parsed as JSON and never executed. For duplicate keys, the last value is kept.
    """
    entries = map_entries(from_json(text, "map<string, string>"))
    # Bind the entries to a lambda argument so the JSON is parsed once instead of at every reference.
    parsed_tags = transform(array(entries), _deduplicate_map_entries)[0]
    return coalesce(tags, when(col(text).rlike(_FLAT_OBJECT_PATTERN), parsed_tags))


def tags_from_columns(*col_names: str) -> Column:
    """Build a tag map from one column per key, such as ``addr:street``. Null and NaN values are dropped."""
    values = (col(f"`{name.replace('`', '``')}`").cast("string") for name in col_names)
    tags = map_from_arrays(lit(list(col_names)), array(*values))
    return map_filter(tags, lambda _, value: value != "NaN")


def drop_null_tags(tags: str = "tags") -> Column:
    """Drop tags with null values, which represent absent keys. A null map becomes an empty map."""
    return coalesce(map_filter(tags, lambda _, value: value.isNotNull()), create_map())


def _deduplicate_map_entries(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(entries.key, index + 2, size(entries)), entry.key
        )

    return map_from_entries(F.filter(entries, is_last_occurrence))
