"""Batch reports on the ad click log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, shift_timestamp
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import asof_join, union_by_name
from shopsignal.operators.pairs import generate_tiled_pairs
from shopsignal.operators.ranking import top_n
from shopsignal.plans.behavior import BUY
from shopsignal.plans.marketing.click_cap import DAILY_CAP, read_clicks
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize, generate_output_path, write_table

CANDIDATE_CAPS = (3, 10, 50, 100, 200)
TOP_ADS = 3
ATTRIBUTION_WINDOW = HOUR
# 2^14 entries: exact up to that many users, and a standard error of 0.8% beyond.
AUDIENCE_PRECISION = 14
SKETCHES_PER_TILE = 64


def capped_ad_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fraud-filtered click history, keeping the first 100 clicks per user, ad and day."""
    return write_table(
        DAILY_CAP.passed(read_clicks(spark, data_dir)),
        output or generate_output_path(spark, "capped_clicks"),
    )


def ad_cap_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks each candidate cap would drop, with and without a daily reset."""
    daily_counts = DAILY_CAP.group_sizes(read_clicks(spark, data_dir))
    counts_by_rule = {
        "daily": daily_counts,
        "never": daily_counts.groupBy("user_id", "ad_id").agg(
            F.sum("clicks").alias("clicks")
        ),
    }
    # A zero-click group keeps every rule in the output on empty input, without affecting any metric.
    empty_group = spark.range(1).select(F.lit(0).alias("clicks"))
    group_counts = union_by_name(
        *(
            union_by_name(counts, empty_group).withColumn("reset_rule", F.lit(rule))
            for rule, counts in counts_by_rule.items()
        )
    )
    capped_count = F.least("clicks", "cap")
    is_over_cap = F.col("clicks") > F.col("cap")
    return (
        group_counts.withColumn("cap", F.explode(F.lit(list(CANDIDATE_CAPS))))
        .groupBy("cap", "reset_rule")
        .agg(
            F.sum(capped_count).alias("passed"),
            F.sum(F.col("clicks") - capped_count).alias("dropped"),
            F.count_if(is_over_cap).alias("warnings"),
            F.count_distinct(F.when(is_over_cap, F.col("user_id"))).alias(
                "warned_users"
            ),
        )
    )


def ad_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily billing statement per ad: total clicks, billable clicks within the cap, and user counts."""
    cap = F.lit(DAILY_CAP.max_count)
    billable = F.sum(F.least("clicks", cap))
    statement = (
        DAILY_CAP.group_sizes(read_clicks(spark, data_dir))
        .groupBy("ad_id", "click_day")
        .agg(
            F.sum("clicks").alias("click_count"),
            billable.alias("billable"),
            (F.sum("clicks") - billable).alias("dropped"),
            F.count("*").alias("user_count"),
            F.count_if(F.col("clicks") > cap).alias("blacklisted_users"),
        )
    )
    return statement.withColumn(
        "dropped_share", F.col("dropped") / F.col("click_count")
    )


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and day, after applying the cap."""
    valid_clicks = drop_nulls(
        DAILY_CAP.passed(read_clicks(spark, data_dir)), "province"
    )
    counts = valid_clicks.groupBy("click_day", "province", "ad_id").agg(
        F.count("*").alias("click_count")
    )
    return top_n(counts, ["click_day", "province"], "ad_id", "click_count", TOP_ADS)


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last click in the preceding hour, if any, ignoring clicks over the cap."""
    purchases = drop_nulls(
        keep_events(read_table(spark, data_dir, "behavior_log"), "behavior", BUY),
        "user_id",
        "ts",
    )
    clicks = materialize(
        DAILY_CAP.passed(read_clicks(spark, data_dir)).select(
            "seq", "user_id", "ad_id", "ts"
        )
    )
    is_in_window = F.col("match.ts") >= shift_timestamp("ts", -ATTRIBUTION_WINDOW)
    return (
        asof_join(
            purchases.select("seq", "user_id", "item_id", "ts"), clicks, ["user_id"]
        )
        .withColumn("click", F.when(is_in_window, F.col("match")))
        .select(
            F.col("seq").alias("buy_seq"),
            "user_id",
            "item_id",
            F.col("ts").alias("buy_ts"),
            F.col("click.seq").alias("click_seq"),
            "click.ad_id",
            F.col("click.ts").alias("click_ts"),
        )
    )


def approx_ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the audience union and intersection for every pair of ads.

    Clicks are aggregated into one theta sketch per ad, so only sketches are paired, avoiding a self-join on clicks.
    """
    clicks = drop_nulls(read_clicks(spark, data_dir), "user_id", "ad_id")
    audiences = clicks.groupBy("ad_id").agg(
        F.theta_sketch_agg("user_id", AUDIENCE_PRECISION).alias("sketch")
    )
    audiences = materialize(
        audiences.withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    num_tiles = F.lit(audiences.count() // SKETCHES_PER_TILE + 1)
    shared_users = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")),
        "a.users",
        "b.users",
    )
    return (
        generate_tiled_pairs(audiences, [], "ad_id", num_tiles)
        .withColumn("shared_users", shared_users)
        .select(
            F.col("a.ad_id").alias("ad_a"),
            F.col("b.ad_id").alias("ad_b"),
            (F.col("a.users") + F.col("b.users") - F.col("shared_users")).alias(
                "combined_users"
            ),
            "shared_users",
        )
    )
