"""Graph algorithms as iterative joins. Each iteration is written to shared storage to truncate lineage."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.storage import Scratch, materialize, store

# BFS finishes within this many levels on most graphs; shortcut edges only pay off on deeper ones.
_PLAIN_BFS_LEVELS = 10
# Enough for chains of a billion nodes. Without a limit, path doubling would never terminate on a cycle.
_MAX_DOUBLINGS = 30


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with ``source`` and ``target`` edge columns.

    Returns ``node`` and ``component``, the smallest node in its component. The smallest nodes themselves are
    omitted. Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond") converge in few iterations even on long chains and never increase the edge count.
    """

    def with_parent(links: DataFrame, endpoint_col: str) -> DataFrame:
        parents = links.groupBy(F.col("high").alias(endpoint_col)).agg(
            F.min("low").alias("parent")
        )
        return lookup_join(links, parents, [endpoint_col], "left")

    low = F.col("low")
    high = F.col("high")
    parent = F.col("parent")
    oriented = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    checkpoints = Scratch(edges.sparkSession)
    links = checkpoints.store(oriented.filter(high != low).distinct())
    previous_checksum = None
    while True:
        # A step can only merge edges or lower an endpoint, so the count and sum detect any change.
        checksum = links.agg(
            F.count("*"), F.sum(high.cast("decimal(20)") + low)
        ).first()
        if checksum == previous_checksum:
            return links.select(high.alias("node"), low.alias("component"))
        previous_checksum = checksum
        large_star = with_parent(links, "low").select(
            high, F.coalesce(parent, low).alias("low")
        )
        small_star = with_parent(large_star, "high").select(
            F.when(low == parent, high).otherwise(low).alias("high"),
            parent.alias("low"),
        )
        links = checkpoints.store(small_star.distinct())
        checkpoints.release(keep=1)


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source BFS from each ``node`` in ``origins`` over distinct ``source`` to ``target`` edges.

    Returns every reachable ``node``, its ``distance`` in hops and the smallest ``origin`` at that distance.
    Each iteration extends the paths improved by the previous one. Deep searches also add shortcut edges, so a
    long chain takes a logarithmic number of iterations. ``edges`` should be materialized.
    """
    weighted_edges = edges.select(
        "source", "target", F.lit(1).cast("bigint").alias("length")
    )
    shortcuts = _build_chain_shortcuts(edges)
    zero_distance = F.lit(0).cast("bigint").alias("distance")
    paths = materialize(
        origins.select(
            "node", F.struct(zero_distance, F.col("node").alias("origin")).alias("way")
        )
    )
    frontier = paths
    for level in count(1):
        if (
            level > _PLAIN_BFS_LEVELS
            and (shortcut_edges := next(shortcuts, None)) is not None
        ):
            weighted_edges = weighted_edges.union(shortcut_edges)
        extended_path = F.col("way").withField(
            "distance", F.col("way.distance") + F.col("length")
        )
        candidates = weighted_edges.join(
            frontier.select(F.col("node").alias("source"), "way"), "source"
        ).select(F.col("target").alias("node"), extended_path.alias("way"))
        paths = materialize(
            union_by_name(paths.withColumn("known", F.col("way")), candidates)
            .groupBy("node")
            .agg(F.min("way").alias("way"), F.min("known").alias("known"))
        )
        frontier = paths.filter(~F.col("way").eqNullSafe(F.col("known")))
        if frontier.isEmpty():
            return paths.select(
                "node",
                F.col("way.distance").cast("int").alias("distance"),
                "way.origin",
            )


def _build_chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of doubling ``length`` for paths through nodes with a single onward edge.

    No batch has more rows than ``edges``. A path's first edge is ``source`` to ``second``, and its final edge
    is ``last`` to ``target``.
    """
    low_degree_nodes = (
        edges.groupBy(F.col("source").alias("second"))
        .agg(
            F.count("*").alias("exits"),
            F.array_distinct(F.array(F.min("target"), F.max("target"))).alias("to"),
        )
        .filter(F.col("exits") <= 2)
    )
    next_hops = F.array_except("to", F.array("source"))
    paths = (
        lookup_join(
            edges.select("source", F.col("target").alias("second")),
            low_degree_nodes,
            ["second"],
        )
        .filter(F.size(next_hops) == 1)
        .select(
            "source",
            "second",
            F.col("second").alias("last"),
            F.get(next_hops, 0).alias("target"),
        )
        .withColumn("length", F.lit(2).cast("bigint"))
    )
    for _ in range(_MAX_DOUBLINGS):
        paths = store(paths)
        if paths.isEmpty():
            return
        yield paths.select("source", "target", "length")
        extensions = paths.toDF(
            "last", "target", "new_last", "new_target", "sequel_length"
        )
        paths = paths.join(extensions, ["last", "target"]).select(
            "source",
            "second",
            F.col("new_last").alias("last"),
            F.col("new_target").alias("target"),
            (F.col("length") + F.col("sequel_length") - 1).alias("length"),
        )
