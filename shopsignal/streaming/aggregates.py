"""Stateful streaming aggregations, and helpers for maintaining tables from their updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.windows import Windows
from shopsignal.streaming.tables import KeyedTable, filter_by_keys
from shopsignal.streaming.watermarks import event_window


def running_counts(
    events: DataFrame, keys: Sequence[str], windows: Windows, count_col: str
) -> DataFrame:
    """Return a stream of running counts per ``window_end`` and ``keys``, emitted whenever a count increases."""
    counts = events.groupBy(event_window(windows), *keys).agg(
        F.count("*").alias(count_col)
    )
    return counts.select(F.col("window.end").alias("window_end"), *keys, count_col)


def deduplicate_window_members(
    events: DataFrame, member_col: str, windows: Windows
) -> DataFrame:
    """Emit each (``window_end``, ``member_col``) pair once, with its minimum ``seq``, in the first batch containing it.

    ``dropDuplicates`` would send every event for a hot key to one task. An aggregation combines them before
    the shuffle, and a member is new if all of its events have the same batch timestamp.
    """
    members = (
        events.withColumn("_batch_time", F.current_timestamp())
        .groupBy(event_window(windows), member_col)
        .agg(
            F.min("seq").alias("seq"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
    )
    return members.filter("_is_new").select(
        F.col("window.end").alias("window_end"), member_col, "seq"
    )


def read_stored_windows(
    table: KeyedTable, df: DataFrame, before_batch_id: int
) -> DataFrame:
    """Read ``table`` as it was before the given batch, filtered to the windows present in ``df``."""
    days = [] if table.is_new(before_batch_id) else table.days_of(df)
    return table.read(days, before_batch_id, filter_by_keys(df, "window_end"))


def add_to_counts(
    table: KeyedTable, increments: DataFrame, count_col: str, batch_id: int
) -> None:
    """Add ``increments`` to each window's stored count and upsert the totals."""
    combined = read_stored_windows(table, increments, batch_id).unionByName(
        increments.select(table.columns)
    )
    table.append(
        combined.groupBy(*table.key).agg(F.sum(count_col).alias(count_col)), batch_id
    )
