import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import ordering
from shopsignal.operators.ordering import (
    Timeline,
    running_max,
    nearest,
    total,
    with_previous,
    with_row_number,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SCHEMA = "key string, ts timestamp, seq bigint, value bigint"


def _generate_events(seed: int) -> list[tuple]:
    """Generate events with two hot keys (one null), tied timestamps and long runs of null values."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", ""]
    return [
        (
            rng.choice(keys),
            rng.randint(-5, 5),
            seq,
            rng.randint(-9, 9) if rng.random() < 0.1 else None,
        )
        for seq in rng.sample(range(-1000, 1000), 400)
    ]


def _reference_running_aggregates(events, reverse: bool):
    values_by_key = defaultdict(list)
    for key, _, seq, value in sorted(
        events, key=lambda event: event[1:3], reverse=reverse
    ):
        seen = values_by_key[key]
        yield (seq, seen[-1], max(seen), sum(seen)) if seen else (seq, None, None, None)
        if value is not None:
            seen.append(value)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("direction", ["before", "after"])
def test_running_aggregates_match_reference(spark, tiny_slices, seed, direction):
    events = make_df(spark, _generate_events(seed), SCHEMA)
    scan = getattr(Timeline(events, ["key"]), direction)
    value = F.col("value")
    scanned = scan(
        events, closest=nearest(value), greatest=running_max(value), sum=total(value)
    )
    assert_same_rows(
        scanned.select("seq", "closest", "greatest", "sum"),
        _reference_running_aggregates(_generate_events(seed), direction == "after"),
    )


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(spark):
    is_hot = F.col("id") % 3 == 0
    events = spark.range(60_000).select(
        F.when(is_hot, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.timestamp_seconds(F.when(is_hot, 0).otherwise(F.col("id"))).alias("ts"),
        F.col("id").alias("seq"),
    )
    slices = Timeline(events, ["key"]).sliced(events).groupBy("key", "_slice").count()
    assert slices.agg(F.max("count")).first()[0] < 6_000
    assert collect_sorted_rows(
        slices.filter(F.col("key") >= 0).select("_slice").distinct()
    ) == [(0,)]


def test_row_number_is_global_without_partition_keys(spark, tiny_slices):
    seqs = [-(2**63), -3, *range(50), 2**63 - 1]
    df = make_df(spark, [(seq,) for seq in reversed(seqs)], "seq bigint")
    assert collect_sorted_rows(with_row_number(df, [], ["seq"], "number")) == list(
        zip(seqs, range(1, len(seqs) + 1))
    )


def test_with_previous_does_not_skip_null_values(spark):
    events = make_df(spark, [("a", 0, 1, 5), ("a", 0, 2, None), ("a", 1, 0, 7)], SCHEMA)
    assert collect_sorted_rows(
        with_previous(events, ["key"], ["value"]), "seq", "previous.value"
    ) == [(0, None), (1, None), (2, 5)]


def test_row_number_is_correct_at_max_slice_count(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(ordering, "SLICES_PER_TASK", ordering.MAX_SLICES)
    df = spark.range(50_000).toDF("seq")
    assert (
        with_row_number(df, [], ["seq"], "number")
        .filter(F.col("number") != F.col("seq") + 1)
        .isEmpty()
    )
