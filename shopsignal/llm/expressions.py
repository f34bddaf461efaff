"""Column expression helpers for operators that use only built-in Spark functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
_CHUNK_CHARACTERS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative numbers.

    Doubles the stride each round, since a fold that appends to an array would be quadratic.
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, index: combine(
                total, _null_to_zero(F.get(totals, index - stride))
            ),
        )

    def scan(values: Column) -> Column:
        rounds = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(rounds, lambda power: F.pow(2, power).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)


def _null_to_zero(number: Column) -> Column:
    return F.coalesce(number, F.lit(0))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Find the leftmost, non-overlapping matches of ``pattern``, which must not produce empty matches.

    Each span has a ``start`` and exclusive ``end`` in code points, the matched ``value``, and the ``context`` on
    either side, stopping at adjacent matches. Offsets are prefix sums of lengths, which avoids a rescan per match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            width = F.lit(CONTEXT_CHARACTERS)
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                F.concat_ws(
                    " ", F.right(gaps[index], width), F.left(gaps[index + 1], width)
                ).alias("context"),
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size chunks, to avoid scanning from the start of the text to find an offset."""
    first, last = ((offset / _CHUNK_CHARACTERS).cast("int") for offset in (start, end))
    joined_chunks = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substr(joined_chunks, start % _CHUNK_CHARACTERS + 1, end - start)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans share the placeholder of the earliest, then longest."""

    def replace_spans(chunks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def render(span: Column, index: Column) -> Column:
            cursor = _null_to_zero(F.get(max_ends, index - 1))
            tag = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= cursor,
                F.concat(_substring_from_chunks(chunks, cursor, span["start"]), tag),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, render), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    def mask(sorted_spans: Column) -> Column:
        masked = let(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0),
            lambda chunks: let(
                prefix_scan(sorted_spans["end"], F.greatest),
                lambda max_ends: replace_spans(chunks, sorted_spans, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            -span["end"],
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    return let(F.sort_array(F.transform(spans, to_sort_key)), mask)


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a uniform value in (0, 1) that depends only on ``seeds``, so it is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2**52
