"""Exact batch reports on site traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, HOUR, MINUTE, calendar_day, hour_end
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.windows import (
    sliding_windows,
    tumbling_windows,
    window_count,
    window_distinct,
    window_sum,
)
from shopsignal.plans.behavior import (
    ACTION_COUNTS,
    build_action_count_aggs,
    has_behavior,
    read_views,
)
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize

SPIKE_PERIOD = 5 * MINUTE
SPIKE_BASELINE = sliding_windows(HOUR, SPIKE_PERIOD)
SPIKE_FACTOR = 3
SPIKE_MIN_VIEWS = 10


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, carts, favourites, purchases, visitors, first-time visitors and buyers per hour."""
    actions = drop_nulls(read_table(spark, data_dir, "behavior_log"), "ts").filter(
        has_behavior(*ACTION_COUNTS.values())
    )
    has_user_id = F.col("user_id").isNotNull()
    is_visitor = has_user_id & (F.col("views") > 0)
    # Events are pre-aggregated to one row per user and hour, so crawlers do not skew this window's partitions.
    first_visit = F.min(F.when(is_visitor, F.col("window_end"))).over(
        Window.partitionBy("user_id")
    )
    hourly_counts = (
        actions.groupBy(hour_end(), "user_id")
        .agg(*build_action_count_aggs())
        .withColumn("first_visit", first_visit)
        .groupBy("window_end")
        .agg(
            *(F.sum(name).alias(name) for name in ACTION_COUNTS),
            F.count_if(is_visitor).alias("visitors"),
            F.count_if(F.col("first_visit") == F.col("window_end")).alias(
                "new_visitors"
            ),
            F.count_if(has_user_id & (F.col("buys") > 0)).alias("buyers"),
        )
    )
    return hourly_counts.withColumn(
        "views_per_visitor", F.try_divide("views", "visitors")
    )


def rolling_day_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct visitor counts over a 24-hour window that slides every five minutes."""
    views = read_views(spark, data_dir, "user_id")
    return window_distinct(
        views, "user_id", sliding_windows(DAY, 5 * MINUTE), name="visitors"
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute periods with over three times the previous hour's view rate, and the top item of each."""
    item_counts = window_count(
        read_views(spark, data_dir),
        ["item_id"],
        tumbling_windows(SPIKE_PERIOD),
        "views",
    )
    sort_key = F.when(
        F.col("item_id").isNotNull(),
        F.struct((-F.col("views")).alias("rank"), "item_id", "views"),
    )
    period_totals = materialize(
        item_counts.groupBy("window_end").agg(
            F.sum("views").alias("views"), F.min(sort_key).alias("top")
        )
    )
    # Using a period's end as its timestamp assigns it to the twelve baseline windows that end after it.
    baseline_input = period_totals.select(
        F.col("window_end").alias("ts"), F.col("views").alias("prior_views")
    )
    baseline = window_sum(baseline_input, [], SPIKE_BASELINE, "prior_views")
    views = F.col("views")
    return (
        period_totals.join(baseline, "window_end", "left")
        .fillna({"prior_views": 0})
        .filter(
            (views >= SPIKE_MIN_VIEWS)
            & (views * SPIKE_BASELINE.overlap > SPIKE_FACTOR * F.col("prior_views"))
        )
        .select(
            "window_end",
            "views",
            "prior_views",
            F.col("top.item_id").alias("top_item_id"),
            F.col("top.views").alias("top_item_views"),
        )
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor retention, with cohorts defined by the day of first visit."""
    active_days = (
        read_views(spark, data_dir, "user_id")
        .select("user_id", calendar_day("ts").alias("day"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )
