"""Column expressions over arrays of ``struct<start, end>`` spans (end exclusive). All run in subquadratic time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start:long,end:long>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once so that lambdas do not recompute or copy it per element."""
    return transform(array(value), func)[0]


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given in any order, into sorted disjoint spans.

    Starts and ends are sorted independently. A merged span closes wherever an end is less than the next start.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return bind_once(
        array(sort_array(spans["start"]), sort_array(spans["end"])), merge_bounds
    )


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted disjoint spans. The first and last gaps may be empty."""
    return zip_with(
        concat(array(lit(0)), spans["end"]), concat(spans["start"], array(length)), span
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each UTF-8 byte span of ``text`` with ``replacement``. The spans must be sorted and disjoint."""

    def extract_gaps(text_bytes: Column) -> Column:
        gaps = find_gaps(spans, F.length(text_bytes))
        return transform(
            gaps,
            lambda gap: text_bytes.substr(
                gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        )

    return array_join(bind_once(text.cast("binary"), extract_gaps), replacement)
