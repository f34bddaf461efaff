"""Funnel analysis: track each key's progress through a sequence of steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import lookup_join


def moment(condition: Column, *extra_cols: str) -> Column:
    """Return a struct of ``ts``, ``seq`` and ``extra_cols``, sortable in event order, where ``condition`` holds."""
    return F.when(condition, F.struct("ts", "seq", *extra_cols))


def join_next_step(
    journeys: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    step: Column,
    after: str,
    name: str,
) -> DataFrame:
    """Keep journeys with a ``step`` event later than column ``after``, adding the earliest one as ``name``."""
    step_events = events.filter(step).select(*keys, F.struct("ts", "seq").alias(name))
    later_events = lookup_join(step_events, journeys, keys).filter(
        F.col(name) > F.col(after)
    )
    return later_events.groupBy(*journeys.columns).agg(F.min(name).alias(name))
