"""Pane-based sliding window aggregation: counts are stored per slide interval rather than per window.

An event belongs to up to 17,280 windows but only one pane. Each batch appends its panes to a table and
aggregates only the windows that it needs to emit.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import ZERO, micros, shift_timestamp
from shopsignal.operators.joins import asof_join, union_by_name
from shopsignal.operators.lateness import WatermarkedWindows
from shopsignal.operators.ranking import top_n_over_spans
from shopsignal.operators.windows import Windows, sum_ranges, with_window_start
from shopsignal.streaming.clock import BEGINNING, END, EventClock, ClockProgress
from shopsignal.streaming.job import Job
from shopsignal.streaming.ranges import Ranges
from shopsignal.streaming.tables import KeyedTable, LogTable, get_schema_ddl


class Panes:
    """Partial sums of ``measure`` per key and window range, in ``history/panes``. ``keys`` are DDL column specs."""

    def __init__(self, job: Job, windows: Windows, keys: Sequence[str], measure: str):
        self.windows = windows
        self.keys = [key.split()[0] for key in keys]
        self.measure = measure
        schema = ", ".join(
            [
                *keys,
                "first_window bigint, last_window bigint, ts timestamp",
                f"{measure} bigint",
            ]
        )
        self.table = job.log_table("history/panes", schema, dated_by="ts")

    def add(self, ranges_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate events by window range, then store and return the panes. Counts rows if the measure is absent."""
        agg_expr = (
            F.sum(self.measure) if self.measure in ranges_df.columns else F.count("*")
        )
        panes_df = (
            ranges_df.filter(F.col("first_window") <= F.col("last_window"))
            .groupBy(*self.keys, "first_window", "last_window")
            .agg(agg_expr.alias(self.measure))
            .filter(F.col(self.measure) != 0)
            .withColumn(
                "ts", self.windows.end(F.col("last_window") - self.windows.overlap)
            )
        )
        return self.table.stored(panes_df, batch_id)

    def ending(self, start_micros: int, end_micros: int) -> tuple[int, int]:
        """Return the first and last index of the windows that end in ``(start_micros, end_micros]``."""
        return start_micros // micros(self.windows.slide) + 1, end_micros // micros(
            self.windows.slide
        )

    def ends(self, indices: Ranges) -> Ranges:
        slide = micros(self.windows.slide)
        return Ranges(tuple((first * slide, last * slide) for first, last in indices))

    def spans(self, indices: Ranges, before: int | None) -> DataFrame:
        """Return the totals for the given window ``indices``, as spans of consecutive windows."""
        panes_df = self.table.during(
            self.ends(indices).widened(micros(self.windows.size), 0), before
        )
        clipped = (
            f"struct(greatest(first_window, {first}L), least(last_window, {last}L))"
            for first, last in indices
        )
        inline_expr = f"inline(array({', '.join(clipped) or 'struct(1L, 0L)'})) AS (_first, _last)"
        ranges_df = panes_df.selectExpr(*self.keys, self.measure, inline_expr)
        ranges_df = ranges_df.withColumnsRenamed(
            {"_first": "first_window", "_last": "last_window"}
        )
        return sum_ranges(ranges_df, self.keys, [self.measure])

    def counts(self, indices: Ranges, before: int | None) -> DataFrame:
        """Return the totals from ``spans``, expanded to one row per window and key."""
        return with_window_start(
            self.windows.expand(self.spans(indices, before)), self.windows
        )


def update_top_n(
    panes: Panes, rankings: KeyedTable, ranges_df: DataFrame, n: int, batch_id: int
) -> list[date]:
    """Add events to panes with a single key column, re-rank the affected windows and return the changed days."""
    new_panes_df, (key_col,) = panes.add(ranges_df, batch_id), panes.keys

    def rank(spans_df: DataFrame) -> DataFrame:
        return top_n_over_spans(spans_df, panes.windows, key_col, panes.measure, n)

    if panes.table.is_new(batch_id):
        return rankings.append(
            rank(sum_ranges(new_panes_df, [key_col], [panes.measure])), batch_id
        )
    affected_indices = Ranges.of(new_panes_df, "first_window", "last_window")
    ranked_df = rank(panes.spans(affected_indices, batch_id + 1))
    return rankings.revise(
        rankings.during(panes.ends(affected_indices), batch_id), ranked_df, batch_id
    )


def publish_counts(
    panes: Panes,
    counts: KeyedTable,
    events: DataFrame,
    progress: ClockProgress,
    batch_id: int,
) -> None:
    """Add events to the panes, emit the windows that have just ended, and update those with late events."""
    new_panes_df = panes.add(panes.windows.ranges(events), batch_id)
    first_due, last_due = panes.ending(progress.before, progress.horizon)
    late_indices = Ranges()
    if progress.before != BEGINNING:
        late_indices = Ranges.of(
            new_panes_df, "first_window", F.least("last_window", F.lit(first_due - 1))
        )
    indices = Ranges.covering([*late_indices, (first_due, last_due)])
    counts.revise(
        counts.during(panes.ends(indices), batch_id),
        panes.counts(indices, batch_id + 1),
        batch_id,
    )


class ClosedCounts:
    """Appends each window's final counts to a table once, and never updates them.

    A window is closed by the first record to arrive that is at least ``delay`` past its end; ``closed_seq`` identifies
    that record. An event is counted in its open windows, and is written to ``too_late`` if any have already closed.
    """

    def __init__(self, job: Job, panes: Panes, counts: LogTable, delay: timedelta):
        if delay < ZERO:
            raise ValueError("a window cannot close before its end")
        self._job = job
        self._panes = panes
        self._counts = counts
        self._delay = delay
        self._clock = EventClock(job)

    def add(
        self,
        records: DataFrame,
        select_events: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Count the selected events of a cached batch, and append the windows closed by any of its records."""
        windows = self._panes.windows
        delay = micros(self._delay)
        progress = self._clock.advance(records, batch_id)
        watermarked_df = self._job.cached(progress.stamp(records, self._delay))
        events = select_events(watermarked_df)
        ranges_df = WatermarkedWindows(windows, lateness=ZERO).ranges(events)
        late_table = self._job.log_table("too_late", get_schema_ddl(events))
        self._job.meanwhile(
            late_table.append,
            ranges_df.filter(F.col("first_window") > windows.first("ts")),
            batch_id,
        )
        self._panes.add(ranges_df, batch_id)

        indices = Ranges.covering(
            [self._panes.ending(progress.before - delay, progress.now - delay)]
        )
        closed_df = self._job.cached(self._panes.counts(indices, batch_id + 1))
        is_latest = F.col("watermark_ts").isNull() | (
            F.col("ts") > shift_timestamp("watermark_ts", self._delay)
        )
        watermark_advances_df = watermarked_df.filter(is_latest).select("seq", "ts")
        window_ends_df = closed_df.withColumns(
            {"ts": F.col("window_end"), "seq": F.lit(0)}
        )
        joined_df = asof_join(
            window_ends_df, watermark_advances_df, [], forward=True, offset=self._delay
        )
        self._counts.append(
            joined_df.withColumn("closed_seq", F.col("match.seq")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the counts of both closed and open windows. Open windows have a null ``closed_seq``."""
        indices = Ranges.covering(
            [self._panes.ending(self._clock.latest() - micros(self._delay), END)]
        )
        return union_by_name(
            self._counts.read(), self._panes.counts(indices, None)
        ).select(self._counts.columns)
