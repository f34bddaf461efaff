"""Random walks over edges with a ``source``, a ``target`` and a transition probability ``weight``.

Each pass chains several steps in one query plan, then materializes to the shared folder to truncate lineage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.storage import materialize

_STEPS_PER_PASS = 6
_EXTRAPOLATED_PASS = 3


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each distinct ``node`` with its PageRank ``score`` (its stationary probability).

    The walk teleports to a uniformly random node with probability ``1 - damping``, and always from a dangling
    node. Scores sum to 1 and each has a relative error below ``tolerance``.

    Up to scale, the scores solve ``x = teleport + damping * flow(x)`` for any positive ``teleport``. Once a step
    changes no value by more than ``eps * teleport``, each value has a relative error of at most ``eps``.
    """
    edges = materialize(edges.withColumn("weight", F.col("weight") * damping))
    source_nodes = edges.select(
        F.col("source").alias("node"), F.lit(True).alias("has_links")
    )
    nodes = materialize(
        union_by_name(nodes, source_nodes)
        .groupBy("node")
        .agg(F.max("has_links").alias("has_links"))
    )
    value = F.col("value")
    teleport_mass = value * F.when(F.col("has_links"), 1 - damping).otherwise(1.0)

    ranks = nodes.withColumn("value", F.lit(1.0))
    for pass_number in count(1):
        teleport = ranks.agg(F.coalesce(F.avg(teleport_mass), F.lit(1.0))).first()[0]
        ranks = materialize(_pagerank_pass(edges, ranks, teleport))
        total, max_delta = ranks.agg(
            F.sum(value), F.max(F.abs(value - F.col("before_last_step")))
        ).first()
        # Normalizing can double the error; using 0.45 instead of 0.5 leaves a margin for higher-order terms.
        if total is None or max_delta <= 0.45 * tolerance * teleport:
            return ranks.select("node", (value / total).alias("score"))
        if pass_number == _EXTRAPOLATED_PASS:
            # The remaining error is in closed cycles and decays by `damping` per step, so the limit can be
            # extrapolated (Haveliwala et al., "Computing PageRank using Power Extrapolation").
            decay = damping**_STEPS_PER_PASS
            extrapolated = (value - decay * F.col("before_pass")) / (1 - decay)
            ranks = ranks.withColumn("value", F.greatest(extrapolated, F.lit(teleport)))


def _pagerank_pass(
    edges: DataFrame, initial_ranks: DataFrame, teleport: float
) -> DataFrame:
    teleport_values = initial_ranks.select("node", F.lit(teleport).alias("value"))
    ranks = initial_ranks
    for _ in range(_STEPS_PER_PASS - 1):
        ranks = _sum_contributions(teleport_values, _propagate_values(edges, ranks))
    last_step = union_by_name(
        teleport_values,
        _propagate_values(edges, ranks),
        ranks.withColumnRenamed("value", "before_last_step"),
        initial_ranks.select("node", "has_links", F.col("value").alias("before_pass")),
    )
    passthrough_cols = (
        F.max(name).alias(name)
        for name in ("before_last_step", "before_pass", "has_links")
    )
    return last_step.groupBy("node").agg(
        F.sum("value").alias("value"), *passthrough_cols
    )


def reach_probability(
    edges: DataFrame, goal_nodes: DataFrame, max_steps: int
) -> DataFrame:
    """Return each ``node`` with ``reach``, the probability of hitting any of ``goal_nodes`` within ``max_steps``.

    ``goal_nodes`` needs a ``node`` column. Nodes with zero probability are omitted.
    """
    goal_nodes = materialize(goal_nodes.select("node", F.lit(1.0).alias("value")))
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight"
    )
    reversed_edges = materialize(
        reversed_edges.join(
            goal_nodes.select(F.col("node").alias("target")), "target", "left_anti"
        )
    )
    probabilities = goal_nodes
    for step in range(1, max_steps + 1):
        probabilities = _sum_contributions(
            goal_nodes, _propagate_values(reversed_edges, probabilities)
        )
        if step % _STEPS_PER_PASS == 0:
            probabilities = materialize(probabilities)
    return probabilities.select("node", F.least("value", F.lit(1.0)).alias("reach"))


def _propagate_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Return each edge's contribution to its target ``node``: the source's ``value`` times the edge ``weight``."""
    joined = lookup_join(
        edges, node_values.select(F.col("node").alias("source"), "value"), ["source"]
    )
    return joined.select(
        F.col("target").alias("node"), (F.col("value") * F.col("weight")).alias("value")
    )


def _sum_contributions(base_values: DataFrame, contributions: DataFrame) -> DataFrame:
    return (
        base_values.union(contributions)
        .groupBy("node")
        .agg(F.sum("value").alias("value"))
    )
