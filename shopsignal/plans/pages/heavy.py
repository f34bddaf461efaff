"""Daily heavy-hitter pages, estimated with a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import calendar_day
from shopsignal.plans.pages.rankings import filter_page_requests
from shopsignal.sources.tables import read_table

# This many counters keep the count error below 0.2% of the day's requests.
MAX_TRACKED_URLS = 2000
# Halfway between the 1% that must be reported and the 0.5% that must not.
MIN_REPORTED_SHARE = 0.0075
# At most this many URLs can each account for 0.5% of a day's requests.
MAX_HEAVY_URLS = 200


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs with at least 1% of each day's requests, without keeping a counter for every URL.

    URLs between 0.5% and 1% may also appear. ``requests`` is an estimate; ``day_requests`` is exact.
    """
    requests = filter_page_requests(read_table(spark, data_dir, "access_log"))
    top_urls = F.call_function(
        "approx_top_k", F.col("url"), F.lit(MAX_HEAVY_URLS), F.lit(MAX_TRACKED_URLS)
    )
    return (
        requests.groupBy(calendar_day("ts").alias("event_day"))
        .agg(top_urls.alias("heaviest"), F.count("*").alias("day_requests"))
        .select(
            "event_day", F.inline("heaviest").alias("url", "requests"), "day_requests"
        )
        .filter(F.col("requests") >= MIN_REPORTED_SHARE * F.col("day_requests"))
    )
