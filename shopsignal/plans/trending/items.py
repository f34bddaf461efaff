"""Item rankings by view count over a one-hour window that slides every five minutes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, MINUTE, period_number
from shopsignal.operators.filters import keep_events
from shopsignal.operators.lanes import LANE, salt_into_lanes, split_hot_keys
from shopsignal.operators.ranking import (
    ITEM_LABEL,
    format_ranking_report,
    top_n,
    top_n_over_spans,
    write_reports,
)
from shopsignal.operators.windows import (
    HOURLY,
    RANGE_ENDS,
    count_spans,
    distinct_spans,
    sliding_windows,
    sum_ranges,
    window_count,
)
from shopsignal.plans.behavior import VIEW, read_views
from shopsignal.sources.feeds import BEHAVIOR
from shopsignal.sources.lines import stream_feed
from shopsignal.storage import materialize, generate_output_path, write_table
from shopsignal.streaming.intake import route_late_events, well_formed
from shopsignal.streaming.job import Job
from shopsignal.streaming.outputs import RankingReports
from shopsignal.streaming.panes import Panes, update_top_n
from shopsignal.streaming.watermarks import (
    OnTimeEvents,
    with_bounded_watermark,
    closed_top_n,
)

ITEM_WINDOWS = sliding_windows(HOUR, 5 * MINUTE)
TOP_ITEMS = 5
VIEW_LATENESS = 10 * MINUTE
RANKING_SCHEMA = "window_end timestamp, place int, item_id bigint, views bigint"


def run_hot_items(job: Job, lines: DataFrame, top: int = TOP_ITEMS) -> DataFrame:
    """Rank the most viewed items of the last hour, every five minutes, from a stream of behavior lines.

    Writes ``rankings`` and their text ``reports``. A late view updates the windows that contain it.
    """
    panes = Panes(job, ITEM_WINDOWS, ["item_id bigint"], "views")
    rankings = job.keyed_table(
        "rankings", RANKING_SCHEMA, ["window_end", "place"], dated_by="window_end"
    )
    reports = RankingReports(
        job.folder("reports"), rankings, "item_id", "views", ITEM_LABEL
    )

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        views = ITEM_WINDOWS.ranges(keep_events(batch, "behavior", VIEW))
        reports.write(batch_id, update_top_n(panes, rankings, views, top, batch_id))

    job.process(
        BEHAVIOR.inspect(lines),
        well_formed(job, BEHAVIOR),
        route_late_events(job),
        update_rankings,
    )
    return rankings.read()


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per sliding hour from the landing table's behavior feed."""
    return run_hot_items(
        Job.in_shared_folder(spark, "hot_items"), stream_feed(spark, data_dir, BEHAVIOR)
    )


def run_closed_hot_items(job: Job, lines: DataFrame, top: int = TOP_ITEMS) -> DataFrame:
    """Append each window's item ranking to ``rankings`` once, when the watermark closes the window.

    Unlike ``run_hot_items``, this never updates a ranking and keeps state for open windows only. Views that
    are late by more than ``max_lateness`` (ten minutes by default) go to ``too_late``. Rankings for windows
    that are still open are returned with ``is_open`` set.
    """
    on_time_views = OnTimeEvents(
        job, keep_events(job.parse(BEHAVIOR, lines), "behavior", VIEW), VIEW_LATENESS
    )

    def compute_rankings(views: DataFrame) -> DataFrame:
        return closed_top_n(
            with_bounded_watermark(views, on_time_views.lateness),
            "item_id",
            ITEM_WINDOWS,
            "views",
            top,
        )

    return on_time_views.append_closed("rankings", compute_rankings)


def closed_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from the landing table's behavior feed, flagging windows that are still open."""
    job = Job.in_shared_folder(spark, "closed_hot_items")
    return run_closed_hot_items(job, stream_feed(spark, data_dir, BEHAVIOR))


def rank_items(views: DataFrame, top: int = TOP_ITEMS) -> DataFrame:
    """Compute the same rankings as ``run_hot_items`` for a batch of views."""
    spans = count_spans(views, ["item_id"], ITEM_WINDOWS, "views")
    return top_n_over_spans(spans, ITEM_WINDOWS, "item_id", "views", top)


def item_view_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a new table with the view counts per item and sliding hour that rankings are based on."""
    counts = window_count(
        read_views(spark, data_dir, "item_id"), ["item_id"], ITEM_WINDOWS, "views"
    )
    return write_table(
        counts, output or generate_output_path(spark, "item_view_counts")
    )


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format and write a human-readable ranking report for every window in the log."""
    ranked = rank_items(read_views(spark, data_dir, "item_id"))
    reports = materialize(format_ranking_report(ranked, "item_id", "views", ITEM_LABEL))
    write_reports(reports, output or generate_output_path(spark, "hot_items_report"))
    return reports


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and hour, with their share of the category's views."""
    views = read_views(spark, data_dir, "item_id", "category_id")
    group_keys = ["window_end", "category_id"]
    counts = window_count(views, ["category_id", "item_id"], HOURLY, "views")
    totals = counts.groupBy(group_keys).agg(F.sum("views").alias("category_views"))
    ranked = top_n(counts, group_keys, "item_id", "views", TOP_ITEMS).join(
        totals, group_keys
    )
    return ranked.withColumn(
        "view_share", F.col("views") / F.col("category_views")
    ).drop("category_views")


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items per sliding hour by distinct visitors, so crawlers and reloads cannot inflate an item's rank."""
    views = read_views(spark, data_dir, "user_id", "item_id")
    spans = distinct_spans(views, "user_id", ["item_id"], ITEM_WINDOWS, "visitors")
    return top_n_over_spans(spans, ITEM_WINDOWS, "item_id", "visitors", TOP_ITEMS)


def _current_and_previous_views(
    views: DataFrame, num_salt_buckets: int, gathered: bool = False
) -> DataFrame:
    """Compute spans of ``views`` and ``previous_views`` per item. The input must have the ``LANE`` salt column."""
    # A view counts as current in its own windows, and as previous in the windows one hour later.
    hours_later = F.col("hours_later")
    ranges = views.withColumn("hours_later", F.explode(F.lit([0, 1]))).select(
        "item_id",
        LANE,
        (ITEM_WINDOWS.first("ts") + hours_later * ITEM_WINDOWS.overlap).alias(
            "first_window"
        ),
        (ITEM_WINDOWS.last("ts") + hours_later * ITEM_WINDOWS.overlap).alias(
            "last_window"
        ),
        (1 - hours_later).alias("views"),
        hours_later.alias("previous_views"),
    )
    return sum_ranges(
        ranges,
        ["item_id"],
        ["views", "previous_views"],
        num_salt_buckets,
        gathered=gathered,
    )


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views, every five minutes."""
    # Each view is shuffled as a single row before it is expanded into the endpoints of its two ranges.
    views = ITEM_WINDOWS.rounded(read_views(spark, data_dir, "item_id"))
    regular_views, hot_key_views, num_salt_buckets = split_hot_keys(
        views, ["item_id"], 2 * RANGE_ENDS
    )
    hot_key_spans = _current_and_previous_views(
        salt_into_lanes(hot_key_views, ["item_id"], num_salt_buckets), num_salt_buckets
    )
    spans = _current_and_previous_views(
        regular_views, num_salt_buckets, gathered=True
    ).unionByName(hot_key_spans)
    gains = spans.withColumn("gain", F.col("views") - F.col("previous_views")).filter(
        F.col("gain") > 0
    )
    return top_n_over_spans(gains, ITEM_WINDOWS, "item_id", "gain", TOP_ITEMS)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top five, with best rank and peak views."""
    ranked = rank_items(read_views(spark, data_dir, "item_id"))
    # An item has at most one row per window, so partition size grows with time rather than traffic.
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranked.withColumn(
            "streak", period_number("window_end", ITEM_WINDOWS.slide) - row_number
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.min("place").alias("best_place"),
            F.max("views").alias("peak_views"),
        )
        .drop("streak")
    )
