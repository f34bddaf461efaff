"""Page navigation analysis. A transition is a pair of consecutive requests from the same IP address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import MINUTE, mean_seconds_between, shift_timestamp
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.graph import shortest_paths
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordering import with_previous
from shopsignal.operators.walks import pagerank, reach_probability
from shopsignal.plans.pages.rankings import filter_page_requests
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize

SESSION_GAP = 30 * MINUTE
HOME_PAGE = "/"
CHECKOUT_PAGE = "/checkout"
CHECKOUT_CLICKS = 10


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_nulls(
        filter_page_requests(read_table(spark, data_dir, "access_log")), "ip"
    ).select("ip", "ts", "seq", "url")


def count_page_transitions(requests: DataFrame) -> DataFrame:
    """Return the transition count (``moves``) and ``mean_seconds`` for each ``source`` and ``target`` URL pair."""
    lagged_requests = with_previous(requests, ["ip"], ["url", "ts"])
    transitions = lagged_requests.filter(
        F.col("ts") <= shift_timestamp("previous.ts", SESSION_GAP)
    )
    return transitions.groupBy(
        F.col("previous.url").alias("source"), F.col("url").alias("target")
    ).agg(
        F.count("*").alias("moves"),
        mean_seconds_between("previous.ts", "ts").alias("mean_seconds"),
    )


def _with_transition_probability(transitions: DataFrame, output_col: str) -> DataFrame:
    transitions = materialize(transitions)
    outgoing_totals = transitions.groupBy("source").agg(F.sum("moves").alias("leaving"))
    return lookup_join(transitions, outgoing_totals, ["source"]).withColumn(
        output_col, F.col("moves") / F.col("leaving")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, probability and mean duration of each page-to-page transition."""
    return _with_transition_probability(
        count_page_transitions(_read_requests(spark, data_dir)), "move_share"
    ).select(
        F.col("source").alias("from_url"),
        F.col("target").alias("to_url"),
        "moves",
        "move_share",
        "mean_seconds",
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the transition graph, rather than by raw hits."""
    requests = _read_requests(spark, data_dir)
    edges = _with_transition_probability(
        count_page_transitions(requests), "weight"
    ).select("source", "target", "weight")
    return pagerank(
        requests.select(F.col("url").alias("node")), edges
    ).withColumnRenamed("node", "url")


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's depth and predecessor on the shortest path of observed transitions from the home page."""
    requests = _read_requests(spark, data_dir)
    pages = requests.select("url").distinct()
    edges = materialize(count_page_transitions(requests).select("source", "target"))
    home_node = pages.filter(F.col("url") == HOME_PAGE).select(
        F.col("url").alias("node")
    )
    distances = shortest_paths(edges, home_node).select(
        F.col("node").alias("source"), "distance"
    )
    best_predecessor = F.min(
        F.struct(
            (F.col("distance") + 1).alias("depth"), F.col("source").alias("via_url")
        )
    )
    predecessors = (
        edges.join(distances, "source")
        .groupBy(F.col("target").alias("url"))
        .agg(best_predecessor.alias("way"))
    )
    is_not_home = F.col("url") != HOME_PAGE
    return pages.join(predecessors, "url", "left").select(
        "url",
        F.when(is_not_home, F.col("way.depth")).otherwise(0).alias("depth"),
        F.when(is_not_home, F.col("way.via_url")).alias("via_url"),
    )


def checkout_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reaching checkout from each page within ten clicks."""
    requests = _read_requests(spark, data_dir)
    page_counts = materialize(
        requests.groupBy(F.col("url").alias("node")).agg(F.count("*").alias("requests"))
    )
    edges = count_page_transitions(requests).join(
        page_counts.withColumnRenamed("node", "source"), "source"
    )
    probabilities = reach_probability(
        edges.withColumn("weight", F.col("moves") / F.col("requests")),
        page_counts.filter(F.col("node") == CHECKOUT_PAGE),
        CHECKOUT_CLICKS,
    )
    return (
        page_counts.join(probabilities, "node", "left")
        .fillna({"reach": 0.0})
        .withColumnRenamed("node", "url")
    )
