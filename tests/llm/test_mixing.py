import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopsignal.llm import splitting_tree
from shopsignal.llm.mixing import MixConfig, cycling_weights, named_weights, plan_mix
from shopsignal.llm.queries import source_mix
from shopsignal.llm.splitting_tree import hypergeometric, split_quotas
from shopsignal.session import default_settings
from tests.llm.support import read_column_by_id, split_words
from tests.support import make_df, numbered, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total word count by weight, iteratively redistributing any excess over a source's epoch cap."""
    targets = {}
    while True:
        remaining, uncapped_sources = (
            sum(sizes.values()) - sum(targets.values()),
            weights.keys() - targets.keys(),
        )
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped_sources))
            for name in uncapped_sources
        }
        capped = {
            name: max_epochs * sizes[name]
            for name, share in shares.items()
            if share > max_epochs * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def make_documents_df(spark, **counts_by_source: int):
    rng = random.Random(0)
    rows = [
        (name, "w " * rng.randint(1, 40))
        for name, count in counts_by_source.items()
        for _ in range(count)
    ]
    return make_df(spark, numbered(rows), SCHEMA)


def test_each_source_meets_target_with_whole_documents(spark, any_corpus):
    sources = read_column_by_id(any_corpus, "source")
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_column_by_id(any_corpus, "text").items()
    }
    names = sorted(set(sources.values()), key=lambda name: (name is None, name))
    totals = {
        name: sum(size for doc_id, size in sizes.items() if sources[doc_id] == name)
        for name in names
    }
    targets = reference_targets(
        totals, {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    )

    mix = collect_sorted_rows(
        source_mix(spark, any_corpus),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert [row[:3] for row in mix] == [
        (doc_id, size, totals[sources[doc_id]]) for doc_id, size in sizes.items()
    ]
    assert [row[3] for row in mix] == pytest.approx(
        [targets[name] for name in sources.values()]
    )
    for name in names:
        source_rows = [
            (size, sampled_words)
            for doc_id, size, *_, sampled_words in mix
            if sources[doc_id] == name
        ]
        assert (
            abs(sum(sampled_words for _, sampled_words in source_rows) - targets[name])
            <= max(source_rows)[0] / 2
        )
        epochs = targets[name] / totals[name]
        assert all(
            sampled_words in (size * math.floor(epochs), size * math.ceil(epochs))
            for size, sampled_words in source_rows
        )


def test_redistributes_shortfall_from_small_sources(spark):
    weights = {"tiny": 10, "small": 3, "large": 1, "unwanted": 0}
    mix = plan_mix(
        make_documents_df(spark, tiny=2, small=60, large=300, unwanted=100),
        MixConfig(named_weights(weights)),
    )
    sources = set(collect_sorted_rows(mix.sizes, "source", "source_size", "target"))
    expected = reference_targets({name: size for name, size, _ in sources}, weights)
    assert {name: target for name, _, target in sources} == pytest.approx(expected)
    row_counts = Counter(
        source for (source,) in collect_sorted_rows(mix.rows(), "source")
    )
    assert (row_counts["tiny"], row_counts["small"], row_counts["unwanted"]) == (
        6,
        180,
        0,
    )


def test_assigns_weights_round_robin_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "BUNDLE_SOURCES", 64)
    documents_df = make_documents_df(
        spark, hot=400, **{f"host{n}": 1 + n % 7 * (n % 3) for n in range(700)}
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = plan_mix(
            documents_df,
            MixConfig(cycling_weights([5, 2, 1]), block_words=50, min_shards=4),
        )
    sources = sorted(
        set(collect_sorted_rows(mix.sizes, "source", "source_size", "target"))
    )
    weights = {name: (5, 2, 1)[index % 3] for index, (name, *_) in enumerate(sources)}
    expected = reference_targets({name: size for name, size, _ in sources}, weights)
    assert {name: target for name, _, target in sources} == pytest.approx(expected)
    sampled_words = Counter()
    for name, text in collect_sorted_rows(mix.rows(), "source", "text"):
        sampled_words[name] += len(split_words(text))
    assert sampled_words == pytest.approx(expected, abs=20)


def test_oversized_budget_samples_weighted_sources_up_to_epoch_cap(spark):
    mix = plan_mix(
        make_documents_df(spark, a=3, b=30, unwanted=5),
        MixConfig(named_weights({"a": 0.1, "b": 0.7}), budget=10),
    )
    assert Counter(
        source for (source,) in collect_sorted_rows(mix.rows(), "source")
    ) == {"a": 9, "b": 90}


def test_plan_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_documents_df(spark, a=200, b=50)
    weights = named_weights({"a": 1, "b": 1})
    plans = [
        collect_sorted_rows(
            plan_mix(
                documents_df.repartition(num_partitions),
                MixConfig(weights, block_words=50, seed=seed),
            ).schedule
        )
        for num_partitions, seed in ((1, 0), (7, 0), (1, 1))
    ]
    assert plans[0] == plans[1] != plans[2]


def test_written_shards_match_schedule_and_source_weights(spark, tmp_path):
    config = MixConfig(named_weights({"a": 1, "b": 3}), block_words=20, min_shards=5)
    mix = plan_mix(make_documents_df(spark, a=1500, b=1500), config)
    mix.write_shards(str(tmp_path / "mix"))
    ids_by_shard = defaultdict(list)
    for shard, _, doc_id in collect_sorted_rows(
        mix.schedule, "shard", "shuffle_key", "doc_id"
    ):
        ids_by_shard[shard].append(doc_id)
    assert list(ids_by_shard) == [0, 1, 2, 3, 4]
    for shard, doc_ids in ids_by_shard.items():
        written = pq.read_table(tmp_path / "mix" / f"shard={shard}").to_pydict()
        assert written["doc_id"] == doc_ids
        assert written["source"].count("b") / len(doc_ids) == pytest.approx(
            0.75, abs=0.08
        )


@pytest.mark.parametrize(
    "shards, bundle_sources", [(1, 128), (7, 128), (300, 128), (1, 1), (7, 1), (300, 4)]
)
def test_quotas_are_met_with_disjoint_ranges_and_balanced_shards(
    spark, monkeypatch, shards, bundle_sources
):
    monkeypatch.setattr(splitting_tree, "BUNDLE_SOURCES", bundle_sources)
    quotas = {"hot": 5000, "rare": 1, None: 130, "empty": 0} | {
        f"host{n}": n for n in range(30)
    }
    ranges = collect_sorted_rows(
        split_quotas(
            make_df(spark, list(quotas.items()), "source string, blocks bigint"),
            shards,
            seed=3,
        )
    )
    for name, quota in quotas.items():
        block_indices = [
            start + n
            for _, source, start, blocks in ranges
            if source == name
            for n in range(blocks)
        ]
        assert sorted(block_indices) == list(range(quota))
    shard_sizes = [
        sum(row[3] for row in ranges if row[0] == shard) for shard in range(shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_bundled_split_matches_global_shuffle_distribution(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "BUNDLE_SOURCES", 8)
    quotas_df = spark.range(4000).select(
        F.col("id").cast("string").alias("source"),
        F.lit(4).cast("long").alias("blocks"),
    )
    observed = Counter(
        blocks
        for shard, *_, blocks in collect_sorted_rows(split_quotas(quotas_df, 2, seed=0))
        if shard == 0
    )
    assert sum(blocks * num_sources for blocks, num_sources in observed.items()) == 8000
    expected = {
        k: math.comb(8000, k) * math.comb(8000, 4 - k) / math.comb(16_000, 4)
        for k in range(1, 5)
    }
    assert {
        k: num_sources / 4000 for k, num_sources in observed.items()
    } == pytest.approx(expected, abs=0.025)


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = hypergeometric(
        *(F.lit(n).cast("bigint") for n in (20, 7, 16)), F.col("id")
    )
    observed = dict(
        collect_sorted_rows(spark.range(20_000).groupBy(sample_col).count())
    )
    expected = {
        k: math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16)
        for k in range(3, 8)
    }
    assert {k: count / 20_000 for k, count in observed.items()} == pytest.approx(
        expected, abs=0.012
    )
