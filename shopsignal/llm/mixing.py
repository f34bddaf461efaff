"""Mix sources to target weights, in shards that are each a representative sample of the mix.

Each source is a stream of its documents in a seeded random order, repeated until it reaches its target and split
into blocks. A splitting tree allocates each shard a number of blocks per source; the shard draws them from a
permutation of the source's blocks and shuffles its documents. The plan uses only ids, sizes and built-in Spark
functions, and is deterministic regardless of partitioning or retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.corpus import ASCII_WHITESPACE, deduplicate_by_id, sanitize_text
from shopsignal.llm.joins import broadcast_if_small
from shopsignal.llm.splitting_tree import split_quotas
from shopsignal.storage import store

# Running totals are computed in 2**12 hash ranges (``stretch``), so that no task processes all of a large source.
_RANGE_BITS = 12
# A prime larger than any block count: multiplying by it permutes the residues modulo that count.
_PERMUTATION_PRIME = 2**61 - 1
# Weights are summed as decimals, since a sum of doubles would depend on the partitioning.
_WEIGHT_TYPE = "decimal(38, 18)"

# Takes a DataFrame of ``source`` and ``source_size``, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are not sampled."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with null last.

    Sources are numbered within range partitions; only the per-partition counts are summed in a single task.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        by_name = F.asc_nulls_last("source")
        partitioned = store(
            sources.repartitionByRange(by_name).withColumn(
                "range", F.spark_partition_id()
            )
        )
        offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        range_offsets = (
            partitioned.groupBy("range").count().select("range", offset.alias("start"))
        )
        index = (
            F.col("start")
            + F.row_number().over(Window.partitionBy("range").orderBy(by_name))
            - 1
        )
        weight = F.lit([float(value) for value in cycle])[index % len(cycle)]
        return partitioned.join(range_offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The mix has ``budget`` times the corpus word count, allocated to sources by ``weight``. No source is read more
    than ``max_epochs`` times; any shortfall is redistributed to the others. The output is split into shards of
    about ``shard_words`` words, with a minimum of ``min_shards`` shards.
    """

    weight: WeightFunction
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2**12
    shard_words: int = 2**22
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    - ``sizes``: every document's ``doc_id``, ``source`` and ``size`` in words, with ``source_size`` and ``target``.
    - ``schedule``: one row per sampled occurrence of a document, with ``doc_id``, ``epoch``, ``shard`` and
      ``shuffle_key``, the sort key within a shard.
    """

    documents: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def rows(self) -> DataFrame:
        """Return a full document row per scheduled occurrence. Each shard is sorted within a single partition."""
        return self._shuffled().select("row.*")

    def write_shards(self, path: str) -> None:
        """Write ``doc_id``, ``source`` and ``text`` to a new directory as Parquet, partitioned by ``shard``."""
        self._shuffled().select(
            "shard", "doc_id", "row.source", "row.text"
        ).write.partitionBy("shard").parquet(path)

    def _shuffled(self) -> DataFrame:
        packed = self.documents.select("doc_id", F.struct("*").alias("row"))
        scheduled = packed.join(broadcast_if_small(store(self.schedule)), "doc_id")
        return scheduled.repartition("shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of ``documents`` by their ``source``. Words are delimited by ASCII whitespace.

    Documents are never split, so a source misses its target by at most half of its longest document. Sample counts
    within a source differ by at most one. A null source is treated as its own source. Documents without words are
    never sampled. Null ids are dropped and duplicate ids count once (see ``deduplicate_by_id``).
    """
    documents = deduplicate_by_id(documents)
    word_count = F.regexp_count(sanitize_text(), F.lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "bigint"
    )
    sizes = (
        store(documents.select("doc_id", "source", word_count.alias("size")))
        .withColumn("order", F.xxhash64(F.lit(config.seed), "doc_id"))
        .withColumn("stretch", F.shiftright("order", 64 - _RANGE_BITS))
    )
    hash_ranges = sizes.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    targets = _add_source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    word_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("words")
    hash_ranges = _join_on_source(
        hash_ranges.select("source", "stretch", word_offset.alias("earlier_words")),
        targets,
    )
    sizes = _join_on_source(sizes, hash_ranges, "stretch")

    samples = _join_on_source(
        _sample_documents(sizes, config),
        _assign_blocks_to_shards(targets, config),
        "block",
    )
    shuffle_key = F.xxhash64(F.lit(config.seed), "shard", "epoch", "doc_id").alias(
        "shuffle_key"
    )
    return MixPlan(
        documents,
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        samples.select("doc_id", "epoch", "shard", shuffle_key),
    )


def _join_on_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on ``source`` and ``keys``, wrapping ``source`` in a struct to make its comparison null-safe."""
    join_key = F.struct("source")
    keyed_right = right.withColumn("wrapped", join_key).drop("source")
    return (
        left.withColumn("wrapped", join_key)
        .join(keyed_right, ["wrapped", *keys])
        .drop("wrapped")
    )


def _add_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` in words and its ``quota`` of blocks."""
    weighted = store(
        config.weight(sources).withColumn(
            "weight", F.greatest("weight", F.lit(0)).cast(_WEIGHT_TYPE)
        )
    )
    capacity = F.col("source_size") * config.max_epochs
    target = F.least(
        capacity,
        F.col("weight") * _solve_words_per_weight(weighted, capacity, config.budget),
    )
    quota = F.ceil(target / config.block_words)
    return weighted.select(
        "source", "source_size", target.alias("target"), quota.alias("quota")
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Return the words per unit of weight after redistributing the shortfall of capped sources (water-filling).

    Each iteration is one aggregation and halves either the shortfall or the uncapped weight, so few are needed.
    """
    weight, rate = F.col("weight"), 0.0
    while True:
        is_capped = capacity <= weight * rate
        words_left = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(words_left.cast("double"), F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _sample_documents(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Select document occurrences whose midpoint is within the source's target, with the midpoint's ``block``."""
    range_window = Window.partitionBy("source", "stretch").orderBy("order", "doc_id")
    first_midpoint = (
        F.col("earlier_words") + F.sum("size").over(range_window) - F.col("size") / 2
    )
    midpoint = F.col("first_middle") + F.col("epoch") * F.col("source_size")
    return (
        sizes.filter(F.col("size") > 0)
        .withColumn("first_middle", first_midpoint)
        .withColumn("epoch", F.explode(F.lit(list(range(config.max_epochs)))))
        .filter(midpoint < F.col("target"))
        .select(
            "doc_id",
            "epoch",
            "source",
            F.floor(midpoint / config.block_words).alias("block"),
        )
    )


def _assign_blocks_to_shards(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each ``block`` in each ``source``'s quota to exactly one ``shard``."""
    total_words = targets.agg(F.sum(F.ceil("target"))).first()[0] or 0
    num_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))
    ranges = split_quotas(
        targets.select("source", F.col("quota").alias("blocks")),
        num_shards,
        config.seed,
    )
    draw_index = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    permuted = F.col("draw").cast("decimal(19)") * _PERMUTATION_PRIME + F.hash(
        F.lit(config.seed), "source"
    )
    return (
        _join_on_source(ranges, targets)
        .repartition("shard")
        .withColumn("draw", draw_index)
        .select(
            "source", F.pmod(permuted, "quota").cast("bigint").alias("block"), "shard"
        )
    )
