"""Column expressions for words and word spans.

A span is a struct of zero-based positions: ``start`` (inclusive) and ``stop`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in ``text``, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the words that ``extract_words`` finds in ``text``."""
    return F.size(extract_words(text, pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def span(start: Column, stop: Column) -> Column:
    """Build the half-open span ``[start, stop)``."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast("array<struct<start:int,stop:int>>"))


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` into sorted, disjoint spans.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """

    def merge(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(stops, i - 1), F.lit(True))
        )
        merged_stops = F.filter(
            stops, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_stops, span)

    starts = F.sort_array(spans["start"])
    stops = F.sort_array(spans["stop"])
    return let(F.struct(starts.alias("starts"), stops.alias("stops")), merge)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def items_in_span(items: Column, bounds: Column) -> Column:
    """Return the ``items`` within the non-empty span ``bounds``.

    Within a lambda, Spark's ``slice`` copies the whole array, which is quadratic over many spans.
    """
    return F.transform(
        F.sequence(bounds["start"], bounds["stop"] - 1), lambda i: F.get(items, i)
    )


def items_outside_spans(items: Column, spans: Column) -> Column:
    """Return the ``items`` not covered by ``spans``, which must already be ``merged``."""

    def drop_covered(all_items: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(all_items))
        gaps = F.filter(
            F.zip_with(starts, stops, span), lambda gap: gap["start"] < gap["stop"]
        )
        uncovered = F.flatten(
            F.transform(gaps, lambda gap: items_in_span(all_items, gap))
        )
        return F.when(F.size(spans) == 0, all_items).otherwise(uncovered)

    return let(items, drop_covered)
