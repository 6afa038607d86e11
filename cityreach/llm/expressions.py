"""Column expressions shared by several text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    lit,
    octet_length,
    struct,
    transform,
    zip_with,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. In a lambda, Spark would evaluate it per element."""
    return transform(array(value), func)[0]


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substrings of ``text`` covered by the byte spans (``start``, ``end``)."""

    def slice_spans(encoded: Column) -> Column:
        return transform(
            spans,
            lambda span: encoded.substr(span.start + 1, span.end - span.start).cast(
                "string"
            ),
        )

    return evaluate_once(text.cast("binary"), slice_spans)


def strip_spans(text: Column, spans: Column) -> Column:
    """Remove byte spans from ``text``. The spans must be sorted and non-overlapping."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, octet_length(text))
    gaps = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return array_join(extract_span_texts(text, gaps), "")
