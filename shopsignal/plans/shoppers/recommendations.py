"""Personalized item recommendations and item-to-item similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, period_number
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.operators.lanes import (
    LANE,
    repartition_into_lanes,
    is_hot_key,
    estimate_lane_count,
    lookup_in_lanes,
    reduce_by_key,
)
from shopsignal.operators.ordering import with_row_number
from shopsignal.operators.ranking import first_n_per_group, top_n
from shopsignal.plans.behavior import VIEW, with_age_in_days
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize

NUM_RECOMMENDATIONS = 10
GLOBAL_SCOPE = "shop"
# Weight of a user's interactions in the global scope, relative to their weight in the item's category.
GLOBAL_SCOPE_WEIGHT = 0.5
# Each scope's item ranking is stored and joined in chunks of this many ranks per row.
RANKS_PER_ROW = 64

MIN_VIEWERS = 20
NUM_SIMILAR_ITEMS = 5
CONTEXT_VIEWS = 3


def _assign_item_scopes(interactions: DataFrame, num_partitions: int) -> DataFrame:
    """Count each item's users and assign its scopes (``shelf``): its most frequent category and the global scope."""
    item_counts = interactions.select("item_id", "category_id", F.lit(1).alias("users"))
    sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct(-F.col("users"), "category_id")
    )
    category = F.min_by("category_id", sort_key).cast("string")
    return (
        reduce_by_key(
            item_counts,
            ["item_id"],
            {"users": F.sum},
            num_partitions,
            subkeys=["category_id"],
        )
        .groupBy("item_id", LANE)
        .agg(
            F.sum("users").alias("audience"),
            F.array_compact(F.array(category, F.lit(GLOBAL_SCOPE))).alias("shelves"),
        )
        .select(
            "item_id",
            "audience",
            (-F.col("audience")).alias("rarity"),
            F.explode("shelves").alias("shelf"),
        )
    )


def _count_seen_items(interactions: DataFrame, item_scopes: DataFrame) -> DataFrame:
    """Count the items each user has interacted with in each scope."""
    num_partitions = estimate_lane_count(item_scopes, F.col("audience"))
    is_hot_item = is_hot_key(item_scopes, ["item_id"], F.col("audience"))
    scoped_interactions = lookup_in_lanes(
        interactions.select("user_id", "item_id"),
        item_scopes,
        ["item_id"],
        is_hot_item,
        num_partitions,
    )
    counts = reduce_by_key(
        scoped_interactions.withColumn("known_items", F.lit(1)),
        ["user_id", "shelf"],
        {"known_items": F.sum},
        num_partitions,
    )
    return counts.drop(LANE)


def _rank_items_by_scope(item_scopes: DataFrame) -> DataFrame:
    """Rank each scope's items by descending audience share, chunked into ``entries`` starting at ``first_rank``."""
    scope_totals = item_scopes.groupBy("shelf").agg(
        F.sum("audience").alias("shelf_audience")
    )
    rank = F.col("rank")
    entry = F.struct(
        rank, "item_id", (F.col("audience") / F.col("shelf_audience")).alias("share")
    )
    return (
        lookup_join(
            with_row_number(item_scopes, ["shelf"], ["rarity", "item_id"], "rank"),
            scope_totals,
            ["shelf"],
        )
        .groupBy("shelf", (rank - (rank - 1) % RANKS_PER_ROW).alias("first_rank"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def recommend(events: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return up to ``count`` top-scoring items per user, excluding items they have interacted with.

    An item's score sums, over its scopes (category and global), the user's affinity for the scope times the item's
    share of the scope's audience. Affinity is proportional to the user's ``n`` past items in the scope. The best
    unseen items of a scope are among its top ``n + count``, which avoids a cross join with the full catalog.
    """
    num_event_partitions = estimate_lane_count(events)
    pairs = reduce_by_key(
        events, ["user_id", "item_id"], {"category_id": F.min}, num_event_partitions
    )
    interactions = materialize(pairs.drop(LANE))
    item_scopes = materialize(_assign_item_scopes(interactions, num_event_partitions))
    user_scope_counts = materialize(_count_seen_items(interactions, item_scopes))

    seen_count = F.col("known_items")
    chunk_keys = ["shelf", "first_rank"]
    max_rank = seen_count + count
    affinity = seen_count * F.when(
        F.col("shelf") == GLOBAL_SCOPE, GLOBAL_SCOPE_WEIGHT
    ).otherwise(1.0)
    num_partitions = estimate_lane_count(user_scope_counts, max_rank + seen_count)
    user_chunks = user_scope_counts.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_ROW)))
    )
    user_chunks = user_chunks.withColumn(
        "ranks",
        F.least(max_rank - F.col("first_rank") + 1, F.lit(RANKS_PER_ROW)).cast("int"),
    )
    is_hot_chunk = is_hot_key(
        user_chunks.groupBy(chunk_keys).agg(F.sum("ranks").alias("ranks")),
        chunk_keys,
        F.col("ranks"),
    )
    scope_scores = (
        lookup_in_lanes(
            user_chunks,
            _rank_items_by_scope(item_scopes),
            chunk_keys,
            is_hot_chunk,
            num_partitions,
        )
        .select(
            "user_id",
            affinity.alias("taste"),
            F.inline(F.slice("entries", 1, F.col("ranks"))),
        )
        .select("user_id", "item_id", (F.col("taste") * F.col("share")).alias("score"))
    )

    # Partition candidates by user. To avoid skew, hot users such as crawlers are salted by item for a partial top-N.
    is_hot_user = is_hot_key(user_scope_counts, ["user_id"], max_rank + seen_count)
    flagged = union_by_name(
        scope_scores,
        interactions.select("user_id", "item_id", F.lit(True).alias("is_known")),
    )
    candidates = (
        repartition_into_lanes(
            flagged, ["user_id", F.when(is_hot_user, F.col("item_id"))], num_partitions
        )
        .groupBy("user_id", "item_id", LANE)
        .agg(F.sum("score").alias("score"), F.max("is_known").alias("is_known"))
        .filter(F.col("is_known").isNull())
    )
    partial_top_n = top_n(
        candidates, ["user_id", LANE], "item_id", "score", count
    ).select("user_id", "item_id", "score")
    ranked = top_n(
        repartition_into_lanes(partial_top_n, ["user_id"], num_partitions),
        ["user_id", LANE],
        "item_id",
        "score",
        count,
    )
    return ranked.select("user_id", "place", "item_id")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, holding out the last logged day for evaluation."""
    events = drop_nulls(
        read_table(spark, data_dir, "behavior_log"), "user_id", "item_id", "ts"
    )
    return recommend(with_age_in_days(events).filter(F.col("age") > 0))


def find_similar_items(
    views: DataFrame, count: int = NUM_SIMILAR_ITEMS, min_viewers: int = MIN_VIEWERS
) -> DataFrame:
    """Return each item's ``count`` most similar items by co-views, among items with at least ``min_viewers`` viewers.

    As in a skip-gram context window, two items co-occur when a user views them within a few items of each other
    in the same hour, which keeps the cost linear. ``similarity`` is the number of users with that co-occurrence
    divided by the geometric mean of the two viewer counts. Short lists are padded with popular items at similarity 0.
    """
    viewer_counts = views.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("viewers")
    )
    eligible_items = materialize(viewer_counts.filter(F.col("viewers") >= min_viewers))
    first_views = views.groupBy(
        "user_id", period_number("ts", HOUR).alias("hour"), "item_id"
    ).agg(F.min("ts").alias("ts"), F.min("seq").alias("seq"))
    user_hour_window = Window.partitionBy("user_id", "hour").orderBy("ts", "seq")
    item = F.struct("item_id", "viewers")
    cooccurrences = (
        lookup_join(first_views, eligible_items, ["item_id"])
        .withColumn(
            "next",
            F.array(
                *(
                    F.lead(item, offset).over(user_hour_window)
                    for offset in range(1, CONTEXT_VIEWS + 1)
                )
            ),
        )
        .select("user_id", item.alias("item"), F.explode("next").alias("other"))
        .filter(F.col("other").isNotNull())
        .groupBy(
            F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b")
        )
        .agg(F.count_distinct("user_id").alias("users"))
    )
    symmetric_pairs = F.array(
        *(
            F.struct(f"{source}.item_id", F.col(target).alias("other"))
            for source, target in (("a", "b"), ("b", "a"))
        )
    )
    similarity = F.col("users") / (F.sqrt("a.viewers") * F.sqrt("b.viewers"))
    scored_pairs = cooccurrences.select(
        F.inline(symmetric_pairs), similarity.alias("similarity")
    )

    popular_items = (
        eligible_items.orderBy(F.desc("viewers"), "item_id")
        .limit(count + 1)
        .agg(F.collect_list(item))
        .scalar()
    )
    fallback_pairs = eligible_items.withColumn("popular", popular_items).select(
        "item_id", F.explode("popular").alias("other")
    )
    candidates = (
        union_by_name(
            scored_pairs,
            fallback_pairs.filter(F.col("item_id") != F.col("other.item_id")),
        )
        .groupBy(
            "item_id",
            F.col("other.item_id").alias("similar_item_id"),
            F.col("other.viewers").alias("viewers"),
        )
        .agg(F.coalesce(F.max("similarity"), F.lit(0.0)).alias("similarity"))
    )
    ranked = first_n_per_group(
        candidates,
        ["item_id"],
        [F.desc("similarity"), F.desc("viewers"), "similar_item_id"],
        count,
    )
    return ranked.select("item_id", "place", "similar_item_id", "similarity")


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar items for each item with enough viewers, using only views and no categories."""
    views = keep_events(read_table(spark, data_dir, "behavior_log"), "behavior", VIEW)
    return find_similar_items(drop_nulls(views, "user_id", "item_id"))
