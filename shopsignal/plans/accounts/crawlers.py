"""Crawler detection: accounts with sustained viewing activity and almost no other actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, period_number
from shopsignal.operators.filters import drop_nulls
from shopsignal.plans.behavior import BUY, CART, FAVOURITE, VIEW, has_behavior
from shopsignal.sources.tables import read_table
from shopsignal.storage import generate_output_path, write_table

CRAWLER_MIN_HOURS = 48
CRAWLER_VIEWS_PER_ACTION = 100


def crawler_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_hours: int = CRAWLER_MIN_HOURS,
    views_per_action: int = CRAWLER_VIEWS_PER_ACTION,
) -> DataFrame:
    """Flag accounts with views in at least ``min_hours`` distinct hours and over ``views_per_action`` views per action.

    Writes metrics for every account with a view to ``accounts``, and IDs for other jobs to exclude to ``crawlers``.
    """
    output = output or generate_output_path(spark, "crawler_accounts")
    events = drop_nulls(
        read_table(spark, data_dir, "behavior_log"), "user_id", "ts"
    ).filter(has_behavior(VIEW, CART, FAVOURITE, BUY))
    activity = events.groupBy("user_id").agg(
        F.count_if(has_behavior(VIEW)).alias("views"),
        F.count_distinct(F.when(has_behavior(VIEW), F.col("item_id"))).alias("items"),
        F.count_distinct(F.when(has_behavior(VIEW), period_number("ts", HOUR))).alias(
            "active_hours"
        ),
        F.count_if(~has_behavior(VIEW)).alias("actions"),
    )
    is_crawler = (F.col("active_hours") >= min_hours) & (
        F.col("views") > views_per_action * F.col("actions")
    )
    accounts = write_table(
        activity.filter(F.col("views") > 0).withColumn("crawler", is_crawler),
        f"{output}/accounts",
    )
    write_table(accounts.filter("crawler").select("user_id"), f"{output}/crawlers")
    return accounts
