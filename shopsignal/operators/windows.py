"""Counts over tumbling and sliding event-time windows.

Exploding an event into all of its sliding windows is too expensive for, say, a one-day window with a five-second
slide. Instead, windows are numbered, each event covers a *range* (``first_window`` to ``last_window``), and only
the two endpoints are shuffled. A running sum over them yields *spans* of consecutive windows with equal totals.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import (
    HOUR,
    ZERO,
    floor_div,
    period_boundary,
    period_end,
    period_number,
    period_start,
)
from shopsignal.operators.lanes import (
    LANE,
    repartition_into_lanes,
    plan_lanes_by_period,
    estimate_lane_count,
    reduce_by_key,
    salt_into_lanes,
    split_hot_keys,
)
from shopsignal.session import shuffle_partitions

# Running sums restart every 2^12 windows, which bounds the number of rows per key in a task.
_CHUNK_BITS = 12
RANGE_ENDS = 2


@dataclass(frozen=True)
class Windows:
    """Windows ``[end - size, end)`` that end at every multiple of ``slide`` since the epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not ZERO < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"the size {self.size} must be a positive multiple of the slide {self.slide}"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    def first(self, ts: Column | str) -> Column:
        """Return the index of the first window that ends after ``ts``."""
        return period_number(ts, self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the last window that contains ``ts``."""
        return period_number(ts, self.slide) + self.overlap

    def end(self, window_index: Column) -> Column:
        return period_boundary(window_index, self.slide)

    def ranges(self, events: DataFrame) -> DataFrame:
        """Add the range of windows that contain each event's ``ts``."""
        return events.withColumns(
            {"first_window": self.first("ts"), "last_window": self.last("ts")}
        )

    def rounded(self, events: DataFrame) -> DataFrame:
        """Round ``ts`` down to the slide to reduce shuffle size. Window assignment is unchanged."""
        return events.withColumn("ts", period_start("ts", self.slide))

    def expand(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per window, with ``window_end`` as the first column."""
        other_cols = [
            name
            for name in spans.columns
            if name not in ("first_window", "last_window")
        ]
        exploded = spans.select(
            F.explode(F.sequence("first_window", "last_window")).alias("_window"),
            *other_cols,
        )
        return exploded.select(
            self.end(F.col("_window")).alias("window_end"), *other_cols
        )


def tumbling_windows(size: timedelta = HOUR) -> Windows:
    return Windows(size, size)


def sliding_windows(size: timedelta, slide: timedelta) -> Windows:
    return Windows(size, slide)


HOURLY = tumbling_windows(HOUR)


def _explode_chunks(ranges: DataFrame) -> DataFrame:
    chunks = F.sequence(
        F.shiftright("first_window", _CHUNK_BITS),
        F.shiftright("last_window", _CHUNK_BITS),
    )
    return ranges.withColumn("_chunk", F.explode(chunks))


def plan_lanes_by_time(
    events: DataFrame, keys: Sequence[str], windows: Windows, weight: int
) -> tuple[int, Column]:
    """Return the ``num_lanes`` and ``lane`` that make ``sum_ranges`` colocate each window's spans in few tasks.

    ``events`` are used only to balance the lanes, counting as ``weight`` endpoints each. They do not affect any sum.
    """
    return plan_lanes_by_period(
        _explode_chunks(windows.ranges(events)), "_chunk", keys, weight
    )


def sum_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    num_lanes: int | None = None,
    lane: Column | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Sum ``measures`` over the ranges that cover each window, returning spans with at least one nonzero sum.

    Empty ranges are ignored and null measures count as 0. No span is longer than the longest range.
    Omitting ``num_lanes`` triggers a count of the ranges, so pass it when they are expensive to compute.
    With a ``lane`` from ``plan_lanes_by_time``, the spans stay partitioned by it and keep the ``LANE`` column.
    Set ``gathered`` to skip the shuffle when the ranges are already partitioned by key.
    """
    num_lanes = num_lanes or estimate_lane_count(ranges, RANGE_ENDS)
    first = F.col("first_window")
    last = F.col("last_window")
    chunk = F.col("_chunk")
    start = F.greatest(first, F.shiftleft(chunk, _CHUNK_BITS))
    stop = F.least(last + 1, F.shiftleft(chunk + 1, _CHUNK_BITS))
    deltas = (
        _explode_chunks(salt_into_lanes(ranges.filter(first <= last), keys, num_lanes))
        .withColumn("_sign", F.explode(F.lit([1, -1])))
        .withColumn("_at", F.when(F.col("_sign") > 0, start).otherwise(stop))
        .withColumns(
            {name: F.coalesce(name, F.lit(0)) * F.col("_sign") for name in measures}
        )
    )
    if not gathered:
        # Spans are small but each can expand to many windows, so spread even a few of them over all partitions.
        num_partitions = max(num_lanes, shuffle_partitions(ranges.sparkSession))
        aggregations = dict.fromkeys(measures, F.sum)
        deltas = reduce_by_key(
            deltas,
            [*keys, "_chunk"],
            aggregations,
            num_partitions,
            subkeys=["_at"],
            lane=lane,
        )
    window_spec = Window.partitionBy(*keys, "_chunk", LANE).orderBy("_at")
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = deltas.select(
        *keys,
        F.col("_at").alias("first_window"),
        (F.lead("_at").over(window_spec) - 1).alias("last_window"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        *([] if lane is None else [LANE]),
    )
    # When several deltas fall on the same window, all but the last produce an empty span.
    return spans.filter(first <= last).filter(
        reduce(operator.or_, (F.col(name) != 0 for name in measures))
    )


def count_spans(
    events: DataFrame, keys: Sequence[str], windows: Windows, name: str
) -> DataFrame:
    """Return the event count per key, as spans."""
    return sum_ranges(windows.ranges(events).withColumn(name, F.lit(1)), keys, [name])


def presence_ranges(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    num_lanes: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Return disjoint ranges that cover exactly the windows in which each key has an event, with their ``LANE``.

    Each event adds the windows not covered by the key's previous event, so no range is longer than ``overlap``.
    Unless already partitioned by key (``gathered``), events are pre-aggregated to the earliest and latest in each
    block of ``overlap`` windows. Those two cover the windows of all events in between.
    """
    overlap, first = windows.overlap, F.col("_first")
    starts = events.withColumn("_first", windows.first("ts"))
    if not gathered:
        num_lanes = num_lanes or estimate_lane_count(events, RANGE_ENDS)
        blocks = (
            salt_into_lanes(starts.select(*keys, first), keys, num_lanes)
            .groupBy(*keys, floor_div(first, overlap), LANE)
            .agg(F.min(first).alias("_earliest"), F.max(first).alias("_latest"))
        )
        block_bounds = F.array_distinct(F.array("_earliest", "_latest"))
        starts = repartition_into_lanes(blocks, keys, num_lanes).withColumn(
            "_first", F.explode(block_bounds)
        )
    previous = F.lag(first).over(Window.partitionBy(*keys, LANE).orderBy(first))
    ranges = starts.select(
        *keys,
        LANE,
        F.greatest(first, previous + overlap).alias("first_window"),
        (first + overlap - 1).alias("last_window"),
    )
    return ranges.filter(F.col("first_window") <= F.col("last_window"))


def distinct_spans(
    events: DataFrame,
    distinct_col: str,
    keys: Sequence[str],
    windows: Windows,
    name: str,
) -> DataFrame:
    """Return the exact count of distinct non-null ``distinct_col`` values per key, as spans.

    A regular key is shuffled once and counted in one task. Only hot keys are spread over tasks by ``distinct_col``.
    """
    events = events.filter(F.col(distinct_col).isNotNull())

    def compute_spans(
        df: DataFrame, num_lanes: int, gathered: bool = False
    ) -> DataFrame:
        ranges = presence_ranges(
            df, [*keys, distinct_col], windows, num_lanes, gathered
        )
        return sum_ranges(
            ranges.withColumn(name, F.lit(1)),
            keys,
            [name],
            num_lanes,
            gathered=gathered,
        )

    if not keys:
        return compute_spans(events, estimate_lane_count(events, RANGE_ENDS))
    if "ts" not in (*keys, distinct_col):
        events = windows.rounded(events)
    # The same task sorts both the events and their range endpoints.
    regular_events, hot_events, num_lanes = split_hot_keys(events, keys, 1 + RANGE_ENDS)
    return compute_spans(regular_events, num_lanes, gathered=True).unionByName(
        compute_spans(hot_events, num_lanes)
    )


def window_count(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows = HOURLY,
    name: str = "events",
) -> DataFrame:
    """Return ``window_end``, ``keys`` and the event count for every non-empty window.

    Counts are partially aggregated before the shuffle, so a hot key or hour needs no salting.
    """
    if windows.overlap == 1:
        window_end = period_end("ts", windows.size).alias("window_end")
        return events.groupBy(window_end, *keys).agg(F.count("*").alias(name))
    return windows.expand(count_spans(events, keys, windows, name))


def window_sum(
    events: DataFrame, keys: Sequence[str], windows: Windows, measure: str
) -> DataFrame:
    """Sum ``measure`` per window and key. Like ``window_count``, but for pre-aggregated rows."""
    return windows.expand(sum_ranges(windows.ranges(events), keys, [measure]))


def window_distinct(
    events: DataFrame,
    distinct_col: str,
    windows: Windows = HOURLY,
    keys: Sequence[str] = (),
    name: str = "members",
) -> DataFrame:
    """Return ``window_end``, ``keys`` and the exact distinct count of ``distinct_col``."""
    return windows.expand(distinct_spans(events, distinct_col, keys, windows, name))


def with_window_start(counts: DataFrame, windows: Windows) -> DataFrame:
    """Add the inclusive ``window_start`` as the first column."""
    start = windows.end(period_number("window_end", windows.slide) - windows.overlap)
    return counts.select(start.alias("window_start"), "*")
