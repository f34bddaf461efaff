"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import period_number, shift_timestamp


def build_partial_sessions(
    events: DataFrame, key: str, gap: timedelta, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``measures`` into one partial session per key and period of length ``gap``.

    A key's events in one period always share a session, so even a hot key has few partial sessions per day.
    """
    partial_sessions = events.groupBy(
        key, period_number("ts", gap).alias("_period")
    ).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        *(aggregate.alias(name) for name, aggregate in measures.items()),
    )
    return partial_sessions.drop("_period")


def merge_sessions(
    sessions: DataFrame,
    key: str,
    gap: timedelta,
    reducers: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge partial or complete sessions at most ``gap`` apart, combining their measures with ``reducers``."""
    window = Window.partitionBy(key).orderBy("session_start")
    last_activity = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_opens", F.col("session_start") > shift_timestamp(last_activity, gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(reducer(name).alias(name) for name, reducer in reducers.items()),
        )
        .drop("_session")
    )
