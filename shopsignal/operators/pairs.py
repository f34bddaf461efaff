"""Pair generation and co-occurrence counting, with large groups distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import lookup_join
from shopsignal.session import shuffle_partitions
from shopsignal.storage import materialize

_ITEMS_PER_TILE = 512


def generate_tiled_pairs(
    df: DataFrame, groups: Sequence[str], member_col: str, num_tiles: Column
) -> DataFrame:
    """Return every pair of rows in a group as structs ``a`` and ``b``, where ``a`` has the smaller ``member_col``.

    Each group is hashed into ``num_tiles`` tiles and each tile pair gets its own join key, so a large group is
    distributed across tasks. The output is still quadratic, so use this only when the pairs are needed.
    """
    tile = F.pmod(F.xxhash64(member_col), num_tiles)
    payload = F.struct(*(name for name in df.columns if name not in groups))
    left_df = df.select(
        *groups,
        tile.alias("_low"),
        F.explode(F.sequence(tile, num_tiles - 1)).alias("_high"),
        payload.alias("x")
    )
    right_df = df.select(
        *groups,
        F.explode(F.sequence(F.lit(0), tile)).alias("_low"),
        tile.alias("_high"),
        payload.alias("y")
    )
    x, y = F.col("x"), F.col("y")
    is_ordered = x[member_col] < y[member_col]
    # The input is small relative to the output. An explicit partition count stops AQE from coalescing partitions.
    num_partitions = shuffle_partitions(df.sparkSession)
    join_keys = [*groups, "_low", "_high"]
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter((F.col("_low") < F.col("_high")) | is_ordered)
        .select(
            F.when(is_ordered, x).otherwise(y).alias("a"),
            F.when(is_ordered, y).otherwise(x).alias("b"),
        )
    )


def find_cooccurring_pairs(owner_items: DataFrame) -> DataFrame:
    """Find item pairs with at least two owners in common, given distinct ``owner`` and ``item`` rows.

    Returns ``item_a < item_b`` with exact counts ``shared`` (common owners), ``owners_a`` and ``owners_b``.

    Candidates come from prefix filtering. Of two common owners, the one with the smaller basket cannot have
    the largest basket for either item, so each item can be pruned from its largest basket without losing a
    pair. A basket then retains only items also found in a larger one, and the largest generates no pairs.
    """
    basket_sizes = owner_items.groupBy("owner").agg(F.count("*").alias("size"))
    with_sizes = materialize(lookup_join(owner_items, basket_sizes, ["owner"]))
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("owners"), F.max(F.struct("size", "owner")).alias("biggest")
    )
    pruned = lookup_join(with_sizes, item_stats, ["item"]).filter(
        F.col("owner") != F.col("biggest.owner")
    )

    # Of a pair's two pruned owners, only the one with the smaller basket can own both items.
    a_is_smaller = F.col("a.biggest") <= F.col("b.biggest")
    candidates = (
        generate_tiled_pairs(
            pruned, ["owner", "size"], "item", F.ceil(F.col("size") / _ITEMS_PER_TILE)
        )
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.owners").alias("owners_a"),
            F.col("b.owners").alias("owners_b"),
            F.least("a.biggest", "b.biggest")["owner"].alias("owner"),
            F.when(a_is_smaller, F.col("b.item"))
            .otherwise(F.col("a.item"))
            .alias("item"),
        )
        .count()
    )
    shared_count = F.col("count") + F.col("size").isNotNull().cast("bigint")
    return (
        candidates.join(with_sizes, ["owner", "item"], "left")
        .select(
            "item_a", "item_b", shared_count.alias("shared"), "owners_a", "owners_b"
        )
        .filter(F.col("shared") >= 2)
    )
