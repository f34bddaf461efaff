"""Join helpers that avoid shuffling text where possible and salt hot keys regardless of the session config."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 16_384
LEAST_LANE_ROWS = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table of a few numeric columns if its row count allows; else it is shuffled."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a stored ``lookup`` with one row per ``key``, whose ``count`` column is the key's frequency.

    Rows with a hot key are hashed by ``doc_id`` into salt buckets, and the lookup row is replicated to each
    bucket. The result includes each row's bucket as ``lane``. Buckets are sized so that at most ``MAX_HOT_KEYS``
    keys need more than one, and only that list of keys is broadcast.
    """
    num_buckets = _salt_bucket_count(lookup, count)
    hot_keys = lookup.filter(num_buckets > 1).select(key, num_buckets.alias("lanes"))
    replicated = lookup.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _salt_hot_keys(df, hot_keys, key).join(replicated, [key, "lane"], how)


def salted_join(
    left: DataFrame, right: DataFrame, key_counts: DataFrame, key: str, count: str
) -> DataFrame:
    """Join like ``salted_lookup``, but allow several ``right`` rows per key, replicating them to each salt bucket."""
    num_buckets = _salt_bucket_count(key_counts, count)
    hot_keys = key_counts.filter(num_buckets > 1).select(
        key, num_buckets.alias("lanes")
    )
    replicated = (
        right.join(F.broadcast(hot_keys), key, "left")
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
        )
        .drop("lanes")
    )
    return _salt_hot_keys(left, hot_keys, key).join(replicated, [key, "lane"])


def _salt_bucket_count(key_counts: DataFrame, count: str) -> Column:
    total = key_counts.agg(F.sum(count)).first()[0] or 0
    return F.ceil(F.col(count) / max(LEAST_LANE_ROWS, math.ceil(total / MAX_HOT_KEYS)))


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    return (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.coalesce("lanes", F.lit(1))))
        .drop("lanes")
    )
