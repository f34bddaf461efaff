"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window function sorts all rows of a key in one task. ``Timeline`` range-partitions the few hot keys
into consecutive slices, evaluates the window within each slice, and then merges in the aggregates of the
preceding slices. Every row is processed, and the result is exact regardless of the slice boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from shopsignal.session import shuffle_partitions

MAX_SLICES = 8192
SLICES_PER_TASK = 8
MIN_SLICE_ROWS = 256
SAMPLES_PER_SLICE = 16
# A key is split once it would fill this many slices, which is half the average task load.
HOT_KEY_SLICES = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice and merged. It is null until the first non-null value."""

    value: Column
    over_rows: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def nearest(value: Column) -> RunningAggregate:
    """Return an aggregate that selects the non-null value closest to the current row."""
    return RunningAggregate(
        value,
        over_rows=lambda values: F.last(values, ignorenulls=True),
        over_slice=lambda values, scan_order: F.max_by(
            values, F.when(values.isNotNull(), scan_order)
        ),
        combine=F.coalesce,
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), F.greatest)


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda values, _: F.sum(values),
        lambda a, b: F.coalesce(a + b, a, b),
    )


class Timeline:
    """A per-key row ordering, defined by non-null integer or timestamp columns with no ties.

    The constructor scans the key and order columns of ``df`` twice to compute slice boundaries, so materialize
    inputs that are expensive to compute. With no ``keys``, all rows form one sequence.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "seq")
    ):
        dtypes = dict(df.dtypes)
        self._keys = list(keys)
        self._order = list(order)
        self._key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
        self._ordinals = [
            (
                F.unix_micros(name)
                if dtypes[name] == "timestamp"
                else F.col(name).cast("bigint")
            )
            for name in order
        ]
        sort_cols = [self._key_hash, *self._ordinals]
        self._position = F.struct(
            *(column.alias(f"p{index}") for index, column in enumerate(sort_cols))
        )
        self._cuts = self._place_cuts(df)

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named aggregate, computed over the preceding rows of the same key."""
        return self._scan(df, aggregates, reverse=False)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named aggregate, computed over the following rows of the same key."""
        return self._scan(df, aggregates, reverse=True)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: 0 for an unsplit key, otherwise an ID that increases with the key's row order.

        Runs a binary search over the slice boundaries with one projection per level, which Spark compiles.
        """
        if not self._cuts:
            return df.withColumn("_slice", F.lit(0))
        df = df.withColumns({"_position": self._position, "_slice": F.lit(0)})
        position_type = dict(df.dtypes)["_position"]
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = json.dumps(
                [
                    boundary.asDict()
                    for boundary in self._cuts[2**level - 1 :: 2 ** (level + 1)]
                ]
            )
            pivot = f"get(from_json('{pivots}', 'array<{position_type}>'), _slice)"
            df = df.withColumn(
                "_slice", F.expr(f"2 * _slice + if({pivot} <= _position, 1, 0)")
            )
        return df.withColumn(
            "_slice", F.when(self._is_hot(), F.col("_slice") + 1).otherwise(0)
        ).drop("_position")

    def _is_hot(self) -> Column:
        return self._key_hash.isin(sorted({boundary[0] for boundary in self._cuts}))

    def _place_cuts(self, df: DataFrame) -> list[Row]:
        """Choose fewer than ``MAX_SLICES`` slice boundaries for hot keys from a sample of fixed expected size."""
        row_count = df.count()
        num_slices = min(
            MAX_SLICES,
            SLICES_PER_TASK * shuffle_partitions(df.sparkSession),
            row_count // MIN_SLICE_ROWS,
        )
        if num_slices < HOT_KEY_SLICES:
            return []
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
        samples = sorted(
            row[0]
            for row in df.sample(fraction, seed=0).select(self._position).collect()
        )
        stride = len(samples) // num_slices + 1
        key_counts = Counter(position[0] for position in samples)
        hot_keys = {
            key
            for key, count in key_counts.items()
            if count * num_slices >= HOT_KEY_SLICES * len(samples)
        }
        return [
            position for position in samples[stride::stride] if position[0] in hot_keys
        ]

    def _scan(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], reverse: bool
    ) -> DataFrame:
        def apply_window(input_df: DataFrame, groups: list[str]) -> DataFrame:
            window = _preceding_rows_window(groups, self._order, reverse)
            return input_df.withColumns(
                {
                    name: a.over_rows(a.value).over(window)
                    for name, a in aggregates.items()
                }
            )

        if not self._cuts:
            return apply_window(df, self._keys)

        sliced_df = self.sliced(df)
        groups = [*self._keys, "_slice"]
        # One row per slice of a hot key, so at most 2 * MAX_SLICES rows are broadcast.
        prefix_df = F.broadcast(
            self._carried(sliced_df.filter(self._is_hot()), aggregates, reverse)
        )
        return (
            apply_window(sliced_df, groups)
            .join(prefix_df, F.struct(*groups) == F.col("_into"), "left")
            .withColumns(
                {
                    name: a.combine(F.col(name), F.col("_carried")[name])
                    for name, a in aggregates.items()
                }
            )
            .drop("_slice", "_into", "_carried")
        )

    def _carried(
        self, hot_df: DataFrame, aggregates: dict[str, RunningAggregate], reverse: bool
    ) -> DataFrame:
        """Compute each slice's prefix aggregates over the same key's preceding slices in scan order."""
        scan_order = F.array(
            *(map(F.bitwise_not, self._ordinals) if reverse else self._ordinals)
        )
        slice_aggs = hot_df.groupBy(*self._keys, "_slice").agg(
            F.min(self._key_hash).alias("_key_hash"),
            *(
                a.over_slice(a.value, scan_order).alias(name)
                for name, a in aggregates.items()
            ),
        )
        window = _preceding_rows_window(["_key_hash", *self._keys], ["_slice"], reverse)
        prefix_cols = (
            a.over_rows(F.col(name)).over(window).alias(name)
            for name, a in aggregates.items()
        )
        return slice_aggs.select(
            F.struct(*self._keys, "_slice").alias("_into"),
            F.struct(*prefix_cols).alias("_carried"),
        )


def _preceding_rows_window(
    groups: Sequence[str], order: Sequence[str], reverse: bool
) -> WindowSpec:
    direction = F.desc if reverse else F.asc
    return (
        Window.partitionBy(*groups)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null for its first row."""
    return Timeline(df, keys, order).before(df, previous=nearest(F.struct(*columns)))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key as column ``name``."""
    with_counts = Timeline(df, keys, order).before(df, **{name: total(F.lit(1))})
    return with_counts.withColumn(name, F.coalesce(name, F.lit(0)) + 1)
