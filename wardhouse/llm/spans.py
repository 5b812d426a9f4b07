"""Column functions for text spans of type ``struct<kind, start, end, ...>``.

Offsets are zero-based and measured in code points, and ``end`` is exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    The stride doubles on each pass (Hillis-Steele scan). This takes ``n log n`` steps, whereas
    appending to an accumulator would copy ``n * n / 2`` elements.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(exponents, items, scan_step)

    return let(values, scan)


def regexp_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of leftmost non-overlapping, non-empty matches."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_scan(end_deltas, operator.add), make_span)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
