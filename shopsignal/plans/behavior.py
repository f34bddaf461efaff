"""Shopper behavior constants and helpers shared across domains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, period_number
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.sources.tables import read_table

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
ACTION_COUNTS = {"views": VIEW, "carts": CART, "favs": FAVOURITE, "buys": BUY}


def has_behavior(*behaviors: str) -> Column:
    return F.col("behavior").isin(*behaviors)


def build_action_count_aggs() -> list[Column]:
    """Build aggregate expressions that count views, carts, favs and buys."""
    return [
        F.count_if(has_behavior(behavior)).alias(name)
        for name, behavior in ACTION_COUNTS.items()
    ]


def read_views(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read view events from the behavior log, dropping rows with a null in ``ts`` or ``required_cols``."""
    return drop_nulls(
        keep_events(read_table(spark, data_dir, "behavior_log"), "behavior", VIEW),
        "ts",
        *required_cols
    )


def with_age_in_days(events: DataFrame) -> DataFrame:
    """Add ``age``: the number of UTC days between each event's date and the latest event date."""
    day = period_number("ts", DAY)
    last_day = events.agg(F.max(day)).first()[0]
    return events.withColumn("age", F.lit(last_day).cast("bigint") - day)
