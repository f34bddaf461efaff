"""Approximate visitor metrics using bitmaps, HyperLogLog sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.hashing import bitmap_offset
from shopsignal.functions.time import DAY, HOUR, hour_end, period_start, shift_timestamp
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.sketches import BloomTable
from shopsignal.plans.behavior import VIEW, read_views
from shopsignal.sources.feeds import BEHAVIOR
from shopsignal.sources.lines import read_feed
from shopsignal.sources.tables import read_table
from shopsignal.storage import generate_output_path, write_table

BITMAP_SIZES = (2**6, 2**12, 2**20, 2**29)
# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
FIRST_MONDAY_AFTER_EPOCH = 4 * DAY


def bitmap_size_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bitmap visitor counts of several sizes with the exact counts, to choose a bitmap size."""
    visitors = (
        read_views(spark, data_dir, "user_id").select(hour_end(), "user_id").distinct()
    )
    # Every size divides the largest, so each visitor only needs to be hashed once.
    return (
        visitors.withColumn(
            "offset", bitmap_offset(F.col("user_id"), max(BITMAP_SIZES))
        )
        .withColumn("bits", F.explode(F.lit(list(BITMAP_SIZES)).cast("array<bigint>")))
        .groupBy("window_end", "bits", F.col("offset") % F.col("bits"))
        .count()
        .groupBy("window_end", "bits")
        .agg(F.sum("count").alias("visitors"), F.count("*").alias("bitmap_visitors"))
        .withColumn(
            "undercount",
            (F.col("visitors") - F.col("bitmap_visitors")) / F.col("visitors"),
        )
    )


def build_hourly_visitor_sketches(views: DataFrame) -> DataFrame:
    """Return one row per ``hour`` with its ``views`` and a mergeable HyperLogLog ``sketch`` of its visitors."""
    return views.groupBy(period_start("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("views"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
    )


def roll_up_visitors(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into views and estimated visitors per hour, day and week."""
    week_start = shift_timestamp(
        period_start(shift_timestamp("hour", -FIRST_MONDAY_AFTER_EPOCH), 7 * DAY),
        FIRST_MONDAY_AFTER_EPOCH,
    )
    return (
        sketches.withColumns({"day": period_start("hour", DAY), "week": week_start})
        .unpivot(["views", "sketch"], ["hour", "day", "week"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def approx_visitor_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly visitor sketches and roll them up into hourly, daily and weekly estimates."""
    sketches = build_hourly_visitor_sketches(read_views(spark, data_dir, "user_id"))
    return roll_up_visitors(
        write_table(sketches, output or generate_output_path(spark, "visitor_sketches"))
    )


def approx_returning_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all logged visitors and use it to flag returning visitors in the new lines.

    There are no false negatives; rare false positives flag a new visitor as returning.
    """
    output = output or generate_output_path(spark, "known_visitors")
    historical_views = drop_nulls(
        keep_events(read_table(spark, data_dir, "behavior_log"), "behavior", VIEW),
        "user_id",
    )
    BloomTable.build(historical_views, "user_id").save(output)
    new_views = keep_events(
        BEHAVIOR.records(read_feed(spark, data_dir, BEHAVIOR)), "behavior", VIEW
    )
    visitors = new_views.groupBy("user_id").agg(F.count("*").alias("views"))
    return BloomTable.load(spark, output).mark(visitors, "user_id", "seen_before")
