"""Shuffles that keep task size constant as the input grows.

A plain ``groupBy`` holds all groups of an input split in one map task, then a fixed fraction of all groups in one
reduce task. For high-cardinality keys, both grow with the input. This module repartitions rows into *lanes*:
explicitly numbered partitions, one task each, whose count scales with the row count. An aggregation or window
whose keys include ``LANE`` needs no further shuffle.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.session import shuffle_partitions

LANE = "_lane"
ROWS_PER_LANE = 1_000_000
# A key is hot if this many keys of its size would exceed a lane's capacity.
HOT_KEYS_PER_LANE = 8
# Hash buckets per shuffle partition. Hot keys are detected by counting rows per bucket instead of per key.
BUCKETS_PER_PARTITION = 1024
# Periods this far apart share lanes, which bounds the number of counts for a log of any length.
PERIOD_SLOTS = 1024


def estimate_lane_count(rows: DataFrame, weight: Column | int = 1) -> int:
    """Estimate the number of lanes needed if each row expands to ``weight`` rows. Scans ``rows`` once."""
    spark = rows.sparkSession
    total_load = rows.agg(F.sum(F.lit(weight))).first()[0] or 0
    min_lanes = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(min_lanes, math.ceil(total_load / ROWS_PER_LANE))


def is_hot_key(
    key_loads: DataFrame, keys: Sequence[str], load: Column, threshold: float = math.inf
) -> Column:
    """Return a predicate matching keys whose row count ``load`` exceeds ``ROWS_PER_LANE / HOT_KEYS_PER_LANE``.

    There are at most ``HOT_KEYS_PER_LANE`` such keys per lane. Keys with a load above ``threshold`` also match.
    """
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        key_loads.filter(load > min(threshold, ROWS_PER_LANE / HOT_KEYS_PER_LANE))
        .select(key_hash)
        .collect()
    )
    return key_hash.isin(sorted({row[0] for row in hot_hashes}))


def _hash_to_lane(keys: Sequence[Column | str], lanes: int) -> Column:
    return F.pmod(F.xxhash64(*keys), lanes).cast("int")


@contextmanager
def _measure_bucket_loads(
    rows: DataFrame, bucket: Column, weight: int
) -> Iterator[DataFrame]:
    """Yield the weighted row count ``_load`` of each of a bounded number of buckets.

    The result is cached within the ``with`` block, so computing it scans ``rows`` only once.
    """
    bucket_loads = (
        rows.groupBy(bucket.alias("_bucket"))
        .agg(F.sum(F.lit(weight)).alias("_load"))
        .persist()
    )
    try:
        yield bucket_loads
    finally:
        bucket_loads.unpersist()


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split ``rows`` into regular keys and hot keys. A key counts as hot if its hash bucket is hot.

    Returns the regular rows repartitioned into lanes, the hot rows unshuffled, and the number of lanes the hot
    rows need. Scans ``rows`` once, and each returned DataFrame scans it again.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    bucket = _hash_to_lane(
        keys, min(ROWS_PER_LANE, BUCKETS_PER_PARTITION * num_partitions)
    )
    load = F.col("_load")
    with _measure_bucket_loads(rows, bucket, weight) as bucket_loads:
        lanes = max(estimate_lane_count(bucket_loads, load), num_partitions)
        # Even when lanes are well below capacity, a key with over half the average load would cause a straggler.
        avg_lane_load = (bucket_loads.agg(F.sum(load)).first()[0] or 0) / lanes
        hot = is_hot_key(bucket_loads, ["_bucket"], load, avg_lane_load / 2)
        hot_lanes = estimate_lane_count(bucket_loads.filter(hot), load)
    regular_df, hot_df = (
        rows.withColumn("_bucket", bucket).filter(cond).drop("_bucket")
        for cond in (~hot, hot)
    )
    return repartition_into_lanes(regular_df, keys, lanes), hot_df, hot_lanes


def plan_lanes_by_period(
    rows: DataFrame, period_col: str, keys: Sequence[str], weight: int
) -> tuple[int, Column]:
    """Return the lane count and an expression assigning each period and key to a lane. Scans ``rows`` once.

    Periods are range-partitioned into evenly loaded lanes. A high-volume period is split by key across several.
    """
    slot = F.pmod(period_col, PERIOD_SLOTS).cast("int")
    with _measure_bucket_loads(rows, slot, weight) as slot_loads:
        lanes = max(
            estimate_lane_count(slot_loads, F.col("_load")),
            shuffle_partitions(rows.sparkSession),
        )
        load_by_slot = dict(slot_loads.collect())
    offsets = [
        0,
        *accumulate(load_by_slot.get(slot_id, 0) for slot_id in range(PERIOD_SLOTS)),
    ]
    offsets_col = F.from_json(F.lit(str(offsets)), "array<bigint>")
    position = offsets_col[slot] + F.pmod(
        F.xxhash64(period_col, *keys), offsets_col[slot + 1] - offsets_col[slot] + 1
    )
    return lanes, F.floor(position / (offsets[-1] + 1) * lanes).cast("int")


def repartition_into_lanes(
    rows: DataFrame,
    keys: Sequence[Column | str],
    lanes: int,
    lane: Column | None = None,
) -> DataFrame:
    """Add ``LANE`` and repartition by it to co-locate each key's rows. Uses ``lane`` if given, else the key hash."""
    return rows.withColumn(
        LANE, _hash_to_lane(keys, lanes) if lane is None else lane
    ).repartitionById(lanes, LANE)


def salt_into_lanes(rows: DataFrame, keys: Sequence[str], lanes: int) -> DataFrame:
    """Repartition into lanes, salting by input partition ID to spread hot keys. No-op if ``LANE`` already exists."""
    return (
        rows
        if LANE in rows.columns
        else repartition_into_lanes(rows, [*keys, F.spark_partition_id()], lanes)
    )


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Callable[[str], Column]],
    lanes: int,
    subkeys: Sequence[str] = (),
    lane: Column | None = None,
) -> DataFrame:
    """Aggregate to one row per ``keys`` and ``subkeys``, partitioned by ``keys``, or by their ``lane`` if given.

    Hot keys are partially aggregated in each lane before the final shuffle, so every reducer must be able to
    merge its own partial results, as sum, min and max can.
    """

    def aggregate_within_lanes(partitioned_df: DataFrame) -> DataFrame:
        grouped = partitioned_df.groupBy(*keys, *subkeys, LANE)
        return grouped.agg(
            *(reducer(name).alias(name) for name, reducer in reducers.items())
        )

    return aggregate_within_lanes(
        repartition_into_lanes(
            aggregate_within_lanes(salt_into_lanes(rows, keys, lanes)),
            keys,
            lanes,
            lane,
        )
    )


def lookup_in_lanes(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: Column, lanes: int
) -> DataFrame:
    """Perform a salted join against a lookup table with few rows per key, and add ``LANE``.

    Rows with ``hot`` keys are salted across all lanes, and their lookup rows are replicated to every lane.
    """
    salted_df = repartition_into_lanes(
        rows, [*keys, F.when(hot, F.xxhash64(*rows.columns))], lanes
    )
    target_lanes = F.when(hot, F.sequence(F.lit(0), F.lit(lanes - 1))).otherwise(
        F.array(_hash_to_lane(keys, lanes))
    )
    replicated_df = lookup_df.withColumn(LANE, F.explode(target_lanes)).repartitionById(
        lanes, LANE
    )
    return salted_df.join(replicated_df, [*keys, LANE])
