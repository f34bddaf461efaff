"""Skew-tolerant joins on key and event time."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import SECOND, ZERO, period_number, shift_timestamp
from shopsignal.operators.ordering import Timeline, running_max, nearest, total


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join against a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a lookup table just grouped by ``keys``. An extra join key forces that shuffle.
    """
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_key", key_hash).join(
        lookup_df.withColumn("_key", key_hash), ["_key", *keys], how
    )
    return joined.drop("_key")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Full outer join on ``key`` and ``left.ts - before <= right.ts <= left.ts + after``.

    Returns the structs ``left`` and ``right``; an unmatched row has null on the other side. Streaming inputs
    need watermarks, and emit an unmatched row once the watermark passes its join interval.

    The join key includes a time bucket, so rows with a reused key are only compared when close in time. Rows
    near a bucket boundary are replicated to the adjacent bucket, so every row finds all matches in its own.
    """
    width = max(4 * (before + after), SECOND)

    def explode_buckets(
        df: DataFrame, side: str, lookback: timedelta, lookahead: timedelta
    ) -> DataFrame:
        buckets = F.sequence(
            period_number(shift_timestamp("ts", -lookback), width),
            period_number(shift_timestamp("ts", lookahead), width),
        )
        replicated = df.select(
            key, "ts", F.struct("*").alias(side), F.explode(buckets).alias("bucket")
        )
        return replicated.withColumn(
            "at_home", F.col("bucket") == period_number("ts", width)
        )

    left_df = explode_buckets(left, "left", before, after).alias("l")
    right_df = explode_buckets(right, "right", after, before).alias("r")
    join_condition = (
        (F.col(f"l.{key}") == F.col(f"r.{key}"))
        & (F.col("l.bucket") == F.col("r.bucket"))
        & F.col("r.ts").between(F.col("l.ts") - before, F.col("l.ts") + after)
    )
    if left.isStreaming:
        joined = left_df.join(right_df, join_condition, "full_outer").filter(
            F.coalesce("l.at_home", "r.at_home")
        )
    else:
        # AQE can split a skewed bucket in inner and anti joins, but not in a full outer join.
        joined = union_by_name(
            left_df.filter("at_home")
            .join(right_df, join_condition)
            .select("left", "right"),
            left_df.filter("at_home").join(right_df, join_condition, "left_anti"),
            right_df.filter("at_home").join(left_df, join_condition, "left_anti"),
        )
    return joined.select("left", "right")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    forward: bool = False,
    offset: timedelta = ZERO,
) -> DataFrame:
    """Add ``match``: the key's latest right row at or before ``left.ts + offset``, ordered by ``(ts, seq)``.

    With ``forward``, match the earliest right row at or after that time. Both sides are unioned into one
    sequence per key, so the cost is linear regardless of how many rows share a key.
    """
    markers = union_by_name(
        _to_markers(left, keys, turn=1, offset=offset, _left=F.struct("*")),
        _to_markers(right, keys, turn=2 if forward else 0, _right=F.struct("*")),
    )
    timeline = _build_timeline(markers, keys)
    scan = timeline.after if forward else timeline.before
    return _select_left_rows(scan(markers, match=nearest(F.col("_right"))), "match")


def nearest_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``earlier`` and ``later``: the ``ts`` and ``seq`` of the key's nearest right row in each direction.

    A right row with the same timestamp counts as earlier. Ties are broken by the smallest ``seq``.
    """
    markers = union_by_name(
        _to_markers(left, keys, turn=1, _left=F.struct("*")),
        _to_markers(right, keys, turn=0, _right=F.struct("ts", "seq")),
    )

    def invert_seq(row: Column) -> Column:
        return row.withField("seq", F.bitwise_not(row["seq"]))

    timeline = _build_timeline(markers, keys)
    with_earlier = timeline.before(
        markers, earlier=running_max(invert_seq(F.col("_right")))
    )
    with_neighbors = timeline.after(with_earlier, later=nearest(F.col("_right")))
    return _select_left_rows(
        with_neighbors, invert_seq(F.col("earlier")).alias("earlier"), "later"
    )


def trailing_count_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Keep left rows with right rows in ``[ts - within, ts]``, adding ``matches`` and ``last_match_ts``.

    Each right row increments a running count at its timestamp and decrements it ``within`` later, which
    avoids generating row pairs.
    """
    markers = union_by_name(
        _to_markers(left, keys, turn=1, _left=F.struct("*")),
        _to_markers(right, keys, turn=0, _step=F.lit(1)),
        _to_markers(right, keys, turn=2, offset=within, _step=F.lit(-1)),
    )
    with_counts = _build_timeline(markers, keys).before(
        markers,
        matches=total(F.col("_step")),
        last_match_ts=running_max(F.when(F.col("_step") > 0, F.col("_at"))),
    )
    return _select_left_rows(
        with_counts.filter(F.col("matches") > 0), "matches", "last_match_ts"
    )


def _to_markers(
    df: DataFrame,
    keys: Sequence[str],
    turn: int,
    offset: timedelta = ZERO,
    **payload: Column,
) -> DataFrame:
    """Convert rows to markers on a shared timeline. ``turn`` breaks timestamp ties, lowest first."""
    payload_cols = (column.alias(name) for name, column in payload.items())
    return df.select(
        *keys,
        shift_timestamp("ts", offset).alias("_at"),
        F.lit(turn).alias("_turn"),
        "seq",
        *payload_cols,
    )


def _build_timeline(markers: DataFrame, keys: Sequence[str]) -> Timeline:
    return Timeline(markers, keys, ["_at", "_turn", "seq"])


def _select_left_rows(markers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return markers.filter(F.col("_left").isNotNull()).select("_left.*", *extra_cols)
