"""Allocate blocks from multiple sources to equal-sized shards as a uniform shuffle would, using only their counts.

Each tree node is a range of shards with a block quota per source. The left child's share is sampled from a
multivariate hypergeometric distribution and the right child gets the remainder, so every quota is met exactly.

No single row holds all sources. Sources are hashed into bundles, the leaves of a second binary tree, and each node's
sample is propagated down that tree. A bundle stores the totals along its own path and recomputes the seeded samples
on it, so bundles stay consistent without exchanging data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.expressions import let, deterministic_uniform
from shopsignal.session import shuffle_partitions

BUNDLE_SOURCES = 1024
# Number of tree levels expanded within one row before the nodes are repartitioned.
_LEVELS_PER_STAGE = 6


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` are selected in ``draws`` without replacement.

    Iterates over the outcomes, derives each probability from the previous one, and selects an outcome with the
    Gumbel-max trick. Tails whose total probability is below 1e-21 by Hoeffding's bound are skipped.
    """
    failures = population - successes
    mean = draws * (successes / population)
    max_deviation = 5 * F.sqrt(F.least(successes, failures, draws, population - draws))
    lower = F.greatest(F.lit(0), draws - failures, F.floor(mean - max_deviation))
    upper = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, key: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"), key.alias("key"), outcome.alias("outcome")
        )

    def step(acc: Column, outcome: Column) -> Column:
        key = acc["log_weight"] - F.log(-F.log(deterministic_uniform(seed, outcome)))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        best_outcome = F.when(key > acc["key"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + F.log(pmf_ratio),
            F.greatest(key, acc["key"]),
            best_outcome,
        )

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(F.lit(0.0), F.lit(float("-inf")), lower),
        step,
    )["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample how ``draws`` without replacement are distributed over groups with positive ``counts``.

    Each group is sampled in turn against the total of the remaining groups.
    """

    def make_state(population: Column, remaining: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"),
            remaining.alias("draws"),
            drawn.alias("drawn"),
        )

    def sample_group(acc: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                acc["population"],
                count,
                acc["draws"],
                F.xxhash64(seed, F.size(acc["drawn"])),
            ),
            lambda n: make_state(
                acc["population"] - count,
                acc["draws"] - n,
                F.concat(acc["drawn"], F.array(n)),
            ),
        )

    return F.aggregate(
        counts,
        make_state(_total(counts), draws, F.array().cast("array<bigint>")),
        sample_group,
    )["drawn"]


def _total(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )


def _quota_struct(source: Column, first: Column, blocks: Column) -> Column:
    return F.struct(
        source.alias("source"), first.alias("first"), blocks.alias("blocks")
    )


def _draws_along_path(
    path: Column, bundle: Column, draws: Column, seed: Column
) -> Column:
    """Return how many of the ``draws`` from all blocks are allocated to each branch on the ``path`` to a bundle.

    Branches use binary heap numbering: the root is 1, and the children of n are 2n and 2n + 1.
    """

    def descend(acc: Column, branch_blocks: Column) -> Column:
        level = F.size(acc)
        branch = F.call_function("shiftright", bundle, F.size(path) - 1 - level)
        population = path[level - 1]
        parent_draws = acc[level - 1]
        is_left = branch % 2 == 0
        left_blocks = F.when(is_left, branch_blocks).otherwise(
            population - branch_blocks
        )
        sample_args = F.array(
            population,
            left_blocks,
            parent_draws,
            F.xxhash64(seed, F.shiftright(branch, 1)),
        )
        return let(
            let(
                sample_args,
                lambda args: hypergeometric(args[0], args[1], args[2], args[3]),
            ),
            lambda left_draws: F.concat(
                acc,
                F.array(
                    F.when(is_left, left_draws).otherwise(parent_draws - left_draws)
                ),
            ),
        )

    return F.aggregate(
        F.slice(path, 2, F.size(path)), F.array(draws).cast("array<bigint>"), descend
    )


def _node_struct(shard: Column, shards: Column, path: Column, quotas: Column) -> Column:
    non_empty = F.filter(quotas, lambda quota: quota["blocks"] > 0)
    return F.struct(
        shard.alias("shard"),
        shards.alias("shards"),
        path.alias("path"),
        non_empty.alias("quotas"),
    )


def _split_node(node: Column, seed: int) -> Column:
    """Split a node and return the children that hold blocks of the bundle. A single-shard node yields only itself."""
    bundle = F.col("bundle")
    shard = node["shard"]
    shards = node["shards"]
    path = node["path"]
    quotas = node["quotas"]
    left_shards = F.shiftright(shards, 1)
    left_blocks = F.call_function("div", path[0] * left_shards, shards)
    node_seed = F.xxhash64(F.lit(seed), shard, shards)

    def build_children(left_path: Column, drawn: Column) -> Column:
        left = F.zip_with(
            quotas,
            drawn,
            lambda quota, n: _quota_struct(quota["source"], quota["first"], n),
        )
        right = F.zip_with(
            quotas,
            drawn,
            lambda quota, n: _quota_struct(
                quota["source"], quota["first"] + n, quota["blocks"] - n
            ),
        )
        right_path = F.zip_with(path, left_path, lambda blocks, n: blocks - n)
        return F.array(
            _node_struct(shard, left_shards, left_path, left),
            _node_struct(shard + left_shards, shards - left_shards, right_path, right),
        )

    def split(left_path: Column) -> Column:
        bundle_draws = F.element_at(left_path, -1)
        drawn = multivariate_hypergeometric(
            quotas["blocks"], bundle_draws, F.xxhash64(node_seed, bundle)
        )
        return let(drawn, lambda counts: build_children(left_path, counts))

    children = let(_draws_along_path(path, bundle, left_blocks, node_seed), split)
    return F.filter(children, lambda child: F.size(child["quotas"]) > 0)


def _expand_descendants(node: Column, levels: int, seed: int) -> Column:
    def expand_level(nodes: Column, _: Column) -> Column:
        return F.flatten(F.transform(nodes, lambda parent: _split_node(parent, seed)))

    return F.aggregate(F.array_repeat(F.lit(0), levels), F.array(node), expand_level)


def _build_bundles(quotas: DataFrame) -> DataFrame:
    """Return each ``bundle`` with its ``quotas`` and ``path``, the block totals of its branches from the root down."""
    depth = (quotas.count() // BUNDLE_SOURCES).bit_length()
    quota_list = F.sort_array(
        F.collect_list(
            _quota_struct(F.col("source"), F.lit(0).cast("bigint"), F.col("blocks"))
        )
    )
    by_bundle = quotas.groupBy(
        (2**depth + F.pmod(F.xxhash64("source"), 2**depth)).alias("bundle")
    )
    branches = F.array(*(F.shiftright("bundle", height) for height in range(depth + 1)))
    bundle_branches = by_bundle.agg(F.sum("blocks").alias("blocks")).withColumn(
        "branch", F.explode(branches)
    )
    paths = (
        bundle_branches.drop("blocks")
        .join(
            bundle_branches.groupBy("branch").agg(F.sum("blocks").alias("blocks")),
            "branch",
        )
        .groupBy("bundle")
        .agg(
            F.sort_array(F.collect_list(F.struct("branch", "blocks")))["blocks"].alias(
                "path"
            )
        )
    )
    return by_bundle.agg(quota_list.alias("quotas")).join(paths, "bundle")


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each ``source``'s number of ``blocks`` among shards whose sizes differ by at most one block.

    Returns ``shard``, ``source``, ``first`` and ``blocks``: the shard is assigned ``blocks`` draws from the source,
    starting at index ``first``. A source's ranges are disjoint and cover its quota. Intermediate rows hold at most
    about ``BUNDLE_SOURCES`` sources.
    """
    root = _node_struct(F.lit(0), F.lit(shards), F.col("path"), F.col("quotas"))
    nodes = _build_bundles(quotas.filter(F.col("blocks") > 0)).select(
        "bundle", root.alias("node")
    )
    height = (shards - 1).bit_length()
    for level in range(0, height, _LEVELS_PER_STAGE):
        repartitioned = nodes.repartition(
            shuffle_partitions(quotas.sparkSession), "bundle", "node.shard"
        )
        descendants = _expand_descendants(
            F.col("node"), min(_LEVELS_PER_STAGE, height - level), seed
        )
        nodes = repartitioned.select("bundle", F.explode(descendants).alias("node"))
    return nodes.select("node.shard", F.inline("node.quotas"))
