"""Data quality and out-of-order metrics for incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import seconds_between
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.ordering import Timeline, running_max
from shopsignal.sources.feeds import FEEDS, validate_mixed_feeds
from shopsignal.sources.tables import read_table

ARRIVAL_LOGS = (
    "behavior_log",
    "access_log",
    "ad_click_log",
    "login_log",
    "order_log",
    "receipt_log",
)
LAG_THRESHOLDS = {"out_of_order": 0, "over_1s": 1, "over_3s": 3, "over_60s": 60}


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text feed's event-time range and its counts of malformed, extra-field and duplicate lines."""
    raw_lines = read_table(spark, data_dir, "raw_lines").filter(
        F.col("feed").isin([feed.name for feed in FEEDS])
    )
    occurrences = F.col("count")
    is_valid = F.col("ts").isNotNull()
    return (
        validate_mixed_feeds(raw_lines.groupBy("feed", "line").count())
        .groupBy("feed")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(F.when(is_valid, 0).otherwise(occurrences)).alias("malformed"),
            F.sum(F.when(is_valid & F.col("too_wide"), occurrences).otherwise(0)).alias(
                "extra_fields"
            ),
            F.sum(F.when(is_valid, occurrences - 1).otherwise(0)).alias("repeated"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each log's records lag behind the maximum event time seen so far, to tune watermark delays."""
    logs = (
        read_table(spark, data_dir, name).withColumn("log_name", F.lit(name))
        for name in ARRIVAL_LOGS
    )
    records = drop_nulls(
        union_by_name(*(log.select("log_name", "seq", "ts") for log in logs)), "ts"
    )
    with_max_ts = Timeline(records, ["log_name"], ["seq"]).before(
        records, newest=running_max(F.col("ts"))
    )
    lag = F.greatest(seconds_between("ts", "newest"), F.lit(0.0))
    return with_max_ts.groupBy("log_name").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(lag > seconds).alias(name)
            for name, seconds in LAG_THRESHOLDS.items()
        ),
        F.max(lag).alias("max_lag_seconds"),
    )
