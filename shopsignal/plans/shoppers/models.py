"""Purchase propensity and shopper segmentation models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.learning import assign_clusters, predict_probability
from shopsignal.plans.behavior import (
    ACTION_COUNTS,
    build_action_count_aggs,
    with_age_in_days,
)
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize

TRAINING_DAYS = 2
DAILY_DECAY = 0.9
NUM_SEGMENTS = 5


def score_next_day_purchases(
    events: DataFrame, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return the last day's purchase ``score`` and ``bought`` label for each user active before that day.

    Each of the ``training_days`` days before the last supplies training labels, with features built from all
    earlier days. The last day is held out: it is scored using only features from the days before it.
    """
    if training_days < 1:
        raise ValueError("the model needs at least one day to learn from")
    days_before = F.col("age") - F.col("target_age")
    weight = F.when(
        days_before > 0, F.pow(F.lit(DAILY_DECAY), days_before - 1)
    ).otherwise(0.0)
    profiles = materialize(
        with_age_in_days(events)
        .groupBy("user_id", "age")
        .agg(*build_action_count_aggs())
        .withColumn("target_age", F.explode(F.lit(list(range(training_days + 1)))))
        .groupBy("user_id", "target_age")
        .agg(
            *(F.sum(F.col(name) * weight).alias(name) for name in ACTION_COUNTS),
            F.sum(weight).alias("active_days"),
            F.min(F.when(days_before > 0, days_before)).alias("days_away"),
            F.some((days_before == 0) & (F.col("buys") > 0)).alias("bought"),
        )
        .filter(F.col("days_away").isNotNull())
    )
    features = [F.log1p(name) for name in (*ACTION_COUNTS, "active_days", "days_away")]
    is_last_day = F.col("target_age") == 0
    scored = predict_probability(
        profiles.filter(~is_last_day),
        profiles.filter(is_last_day),
        features,
        F.col("bought"),
    )
    return scored.select("user_id", "score", "bought")


def purchase_propensity(
    spark: SparkSession, data_dir: str, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Predict each user's purchase probability on the last logged day, training on the ``training_days`` before it."""
    return score_next_day_purchases(
        drop_nulls(read_table(spark, data_dir, "behavior_log"), "user_id", "ts"),
        training_days,
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their log-transformed view, save and purchase counts."""
    events = drop_nulls(read_table(spark, data_dir, "behavior_log"), "user_id")
    users = materialize(events.groupBy("user_id").agg(*build_action_count_aggs()))
    return assign_clusters(
        users, [F.log1p(name) for name in ACTION_COUNTS], NUM_SEGMENTS
    )
