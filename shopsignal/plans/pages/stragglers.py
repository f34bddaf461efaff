"""Batch reports on how late requests in the access log affected the page rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import ZERO
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.lanes import LANE, estimate_lane_count
from shopsignal.operators.lateness import WatermarkedWindows, with_watermark
from shopsignal.operators.ranking import top_n_over_spans
from shopsignal.operators.windows import RANGE_ENDS, plan_lanes_by_time, sum_ranges
from shopsignal.plans.pages.rankings import (
    CLOSING_WINDOWS,
    PAGE_WINDOWS,
    TOP_PAGES,
    WATERMARK_DELAY,
    filter_late_requests,
    filter_page_requests,
)
from shopsignal.sources.tables import read_table
from shopsignal.storage import generate_output_path, write_table


def _read_watermarked_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_watermark(
        drop_nulls(read_table(spark, data_dir, "access_log"), "ts"), WATERMARK_DELAY
    )


def late_page_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the logged page requests that arrived after all of their windows had closed."""
    return write_table(
        filter_late_requests(_read_watermarked_log(spark, data_dir)),
        output or generate_output_path(spark, "late_requests"),
    )


def _count_on_time_and_late_requests(
    spark: SparkSession,
    data_dir: str,
    num_lanes: int | None = None,
    lane_expr: Column | None = None,
) -> DataFrame:
    """Return on-time and late request counts per URL over spans of consecutive windows."""
    first_on_time_window = WatermarkedWindows(PAGE_WINDOWS, lateness=ZERO).first_open()

    def build_range(
        first_window: Column, last_window: Column, on_time_flag: int
    ) -> Column:
        return F.struct(
            first_window.alias("first_window"),
            last_window.alias("last_window"),
            F.lit(on_time_flag).alias("first_count"),
            F.lit(1 - on_time_flag).alias("stragglers"),
        )

    last_window = PAGE_WINDOWS.last("ts")
    range_structs = F.array(
        build_range(
            CLOSING_WINDOWS.first_open(),
            F.least(first_on_time_window - 1, last_window),
            0,
        ),
        build_range(first_on_time_window, last_window, 1),
    )
    window_ranges = filter_page_requests(_read_watermarked_log(spark, data_dir)).select(
        "url", F.inline(range_structs)
    )
    num_lanes = num_lanes or estimate_lane_count(
        read_table(spark, data_dir, "access_log"), RANGE_ENDS
    )
    spans = sum_ranges(
        window_ranges, ["url"], ["first_count", "stragglers"], num_lanes, lane_expr
    )
    return spans.withColumn("final_count", F.col("first_count") + F.col("stragglers"))


def page_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URL counts revised by late requests in the minute after their window was first ranked."""
    return PAGE_WINDOWS.expand(
        _count_on_time_and_late_requests(spark, data_dir).filter(
            F.col("stragglers") > 0
        )
    )


def hot_page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published top-three positions whose URL changed because of late requests."""

    def build_entry(ranking: str, count_col: str) -> Column:
        return F.struct(
            F.lit(ranking).alias("ranking"), F.col(count_col).alias("requests")
        )

    # Most spans have no late requests and are identical in both rankings, so rank them only once.
    entries = F.when(
        F.col("stragglers") == 0, F.array(build_entry("both", "final_count"))
    ).otherwise(
        F.array(
            build_entry("first", "first_count"), build_entry("final", "final_count")
        )
    )
    # Partition by time: a task can prune a span only if it also holds higher-ranked spans for the same windows.
    # A request has up to two ranges: the windows for which it was late, and those for which it was on time.
    requests = filter_page_requests(read_table(spark, data_dir, "access_log"))
    num_lanes, lane_expr = plan_lanes_by_time(
        requests, ["url"], PAGE_WINDOWS, 2 * RANGE_ENDS
    )
    counts = _count_on_time_and_late_requests(spark, data_dir, num_lanes, lane_expr)
    spans = counts.select(
        "url", "first_window", "last_window", LANE, F.inline(entries)
    ).filter(F.col("requests") > 0)
    candidates = top_n_over_spans(
        spans,
        PAGE_WINDOWS,
        "url",
        "requests",
        TOP_PAGES,
        groups=["ranking"],
        lanes=num_lanes,
    )

    def merge_top_n(ranking: str) -> Column:
        sortable_entry = F.when(
            F.col("ranking").isin(ranking, "both"),
            F.struct(-F.col("requests"), "url", "requests"),
        )
        return F.slice(
            F.sort_array(F.collect_list(sortable_entry)), 1, TOP_PAGES
        ).alias(ranking)

    return (
        candidates.groupBy("window_end", LANE)
        .agg(merge_top_n("first"), merge_top_n("final"))
        .select(
            "window_end",
            F.posexplode(F.arrays_zip("first", "final")).alias("index", "holders"),
        )
        .select(
            "window_end",
            (F.col("index") + 1).alias("place"),
            F.col("holders.first.url").alias("first_url"),
            F.col("holders.first.requests").alias("first_count"),
            F.col("holders.final.url").alias("final_url"),
            F.col("holders.final.requests").alias("final_count"),
        )
        .filter(~F.col("final_url").eqNullSafe(F.col("first_url")))
    )
