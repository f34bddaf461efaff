import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import pairs
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.mark.parametrize("tiles", [1, 2, 7])
def test_tiling_generates_each_pair_once(spark, tiles):
    pairs_df = pairs.generate_tiled_pairs(spark.range(-4, 8), [], "id", F.lit(tiles))
    assert_same_rows(
        pairs_df.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")),
        combinations(range(-4, 8), 2),
    )


@pytest.mark.parametrize("seed", range(3))
def test_cooccurring_pairs_match_set_intersections(spark, monkeypatch, seed):
    monkeypatch.setattr(pairs, "_ITEMS_PER_TILE", 3)
    rng = random.Random(seed)
    owner_items = {(int(rng.expovariate(0.2)), rng.randint(-5, 25)) for _ in range(150)}
    owners = defaultdict(set)
    for owner, item in owner_items:
        owners[item].add(owner)
    expected = [
        (a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b]))
        for a, b in combinations(sorted(owners), 2)
        if len(owners[a] & owners[b]) >= 2
    ]
    assert_same_rows(
        pairs.find_cooccurring_pairs(
            make_df(spark, list(owner_items), "owner bigint, item bigint")
        ),
        expected,
    )


def test_owner_of_all_items_does_not_cause_pair_explosion(spark):
    hot_owner_df = spark.range(100_000).select(
        F.lit(-1).cast("bigint").alias("owner"), F.col("id").alias("item")
    )
    sparse_owners_df = spark.range(100_000).select(F.greatest("id", F.lit(1)), "id")
    assert collect_sorted_rows(
        pairs.find_cooccurring_pairs(hot_owner_df.union(sparse_owners_df))
    ) == [(0, 1, 2, 2, 2)]
