"""Two-event pattern matching per key. Events must have non-null ``ts``, ``seq`` and key columns."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import shift_timestamp
from shopsignal.operators.ordering import (
    Timeline,
    running_max,
    nearest,
    total,
    with_previous,
)

EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)


def match_next(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: timedelta,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return each ``second`` event immediately following a ``first`` event, whose time is added as ``first_ts``.

    The signed time difference must be less than ``within``. Matches may overlap.
    """
    lagged = with_previous(
        events.withColumn("opens", first), keys, ["opens", "ts"], order
    )
    matched = lagged.filter(
        second
        & F.col("previous.opens")
        & (F.col("ts") < shift_timestamp("previous.ts", within))
    )
    return matched.select(*events.columns, F.col("previous.ts").alias("first_ts"))


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: timedelta,
) -> DataFrame:
    """Return each ``first`` event with ``deadline_ts`` and ``second_ts``, the time of the next ``second`` event.

    Other events are skipped, and one ``second`` event can match several ``first`` events. ``second_ts`` is null
    if there is no match before the deadline.
    """
    candidates = events.filter(first | second)
    with_next = Timeline(candidates, keys).after(
        candidates, second_ts=nearest(F.when(second, F.col("ts")))
    )
    deadline = shift_timestamp("ts", within)
    match_ts = F.when(F.col("second_ts") < deadline, F.col("second_ts"))
    return with_next.filter(first).withColumns(
        {"deadline_ts": deadline, "second_ts": match_ts}
    )


def match_timeouts(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: timedelta,
) -> DataFrame:
    """Return ``first`` events not followed by a ``second`` event before the deadline, adding ``deadline_ts``."""
    match_results = match_followed_by(events, keys, first, second, within)
    return match_results.filter(F.col("second_ts").isNull()).drop("second_ts")


def pair_consecutive_events(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Greedily pair events with their immediate predecessor, earliest first, using each event at most once.

    ``condition`` determines whether an event can pair with ``previous``, a struct of the predecessor's ``order``
    columns. Adds ``pair``, an ID shared only by the two events of a pair within their key.

    In a consecutive run of pairable events, every second event completes a pair, so two running aggregates
    can replace row-by-row iteration.
    """
    timeline = Timeline(events, keys, order)
    current = F.struct(*order)
    row_index = F.coalesce("_earlier", F.lit(0))
    lagged = timeline.before(
        events, previous=nearest(current), _earlier=total(F.lit(1))
    )
    can_pair = F.coalesce(condition, F.lit(False))
    runs = timeline.before(
        lagged, _chain_start=running_max(F.when(~can_pair, row_index))
    )
    completes_pair = can_pair & ((row_index - F.col("_chain_start")) % 2 == 1)
    return runs.select(
        *events.columns,
        F.when(completes_pair, F.col("previous")).otherwise(current).alias("pair")
    )
