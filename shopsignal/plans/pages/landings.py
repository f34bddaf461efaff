"""Session metrics by landing page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import calendar_day, mean_seconds_between
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.sessions import merge_sessions, build_partial_sessions
from shopsignal.plans.pages.navigation import SESSION_GAP
from shopsignal.plans.pages.rankings import filter_page_requests
from shopsignal.sources.feeds import access_feed
from shopsignal.sources.lines import read_feed
from shopsignal.storage import Scratch, generate_output_path, write_table


def summarize_landings(requests: DataFrame) -> DataFrame:
    """Compute session count, mean duration and bounces (single-URL sessions) per UTC day and landing URL."""
    partial_aggs = {
        "requests": F.count("*"),
        "opening": F.min(F.struct("ts", "seq", "url")),
        "lowest_url": F.min("url"),
        "highest_url": F.max("url"),
    }
    merge_funcs = {
        "requests": F.sum,
        "opening": F.min,
        "lowest_url": F.min,
        "highest_url": F.max,
    }
    sessions = merge_sessions(
        build_partial_sessions(requests, "ip", SESSION_GAP, partial_aggs),
        "ip",
        SESSION_GAP,
        merge_funcs,
    )
    bounces = F.count_if(F.col("lowest_url") == F.col("highest_url"))
    group_cols = [
        calendar_day("session_start").alias("visit_day"),
        F.col("opening.url").alias("landing_url"),
    ]
    return sessions.groupBy(group_cols).agg(
        F.count("*").alias("visits"),
        F.sum("requests").alias("requests"),
        bounces.alias("bounces"),
        (bounces / F.count("*")).alias("bounce_rate"),
        mean_seconds_between("session_start", "session_end").alias("mean_seconds"),
    )


def landing_page_report(
    spark: SparkSession, data_dir: str, output: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Report daily sessions, bounce rate and duration per landing page, from raw log lines in time zone ``zone``.

    Requests are sessionized by IP address, splitting on gaps over 30 minutes. Writes to ``report`` and ``quarantine``.
    """
    feed = access_feed(zone)
    output = output or generate_output_path(spark, "landing_pages")
    with Scratch(spark) as scratch:
        parsed = scratch.store(feed.inspect(read_feed(spark, data_dir, feed)))
        write_table(
            drop_nulls(parsed, "error").select("seq", "line", "error"),
            f"{output}/quarantine",
        )
        requests = filter_page_requests(parsed.filter(F.col("error").isNull()))
        return write_table(summarize_landings(requests), f"{output}/report")
