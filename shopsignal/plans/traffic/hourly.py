"""Streaming jobs that maintain hourly page view and visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.hashing import BITMAP_BITS, bitmap_offset
from shopsignal.functions.time import hour_end
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordering import with_row_number
from shopsignal.operators.sketches import build_bitmap_chunks
from shopsignal.operators.windows import HOURLY
from shopsignal.plans.behavior import VIEW
from shopsignal.sources.feeds import BEHAVIOR
from shopsignal.sources.lines import stream_feed
from shopsignal.sources.tables import read_table, stream_table
from shopsignal.streaming.aggregates import (
    add_to_counts,
    deduplicate_window_members,
    running_counts,
    read_stored_windows,
)
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import (
    enforce_arrival_order,
    route_late_events,
    well_formed,
)
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import KeyedTable, filter_by_keys
from shopsignal.streaming.watermarks import apply_max_lateness, event_window


def _get_hourly_table(job: Job, name: str, measures_ddl: str) -> KeyedTable:
    return job.keyed_table(
        name,
        f"window_end timestamp, {measures_ddl}",
        ["window_end"],
        dated_by="window_end",
    )


def run_page_views(job: Job, lines: DataFrame) -> DataFrame:
    """Count page views per hour from a stream of behavior lines. Upserts ``page_views``."""
    views = keep_events(job.parse(BEHAVIOR, lines), "behavior", VIEW)
    totals = _get_hourly_table(job, "page_views", "views bigint")
    job.process(
        running_counts(apply_max_lateness(job, views), [], HOURLY, "views"),
        totals.append,
    )
    return totals.read()


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behavior lines and return hourly page view counts."""
    return run_page_views(
        Job.in_shared_folder(spark, "page_views"),
        stream_feed(spark, data_dir, BEHAVIOR),
    )


def run_unique_visitors(job: Job, lines: DataFrame, behavior: str = VIEW) -> DataFrame:
    """Compute the exact hourly count of distinct users with the given ``behavior``. Upserts ``visitors``.

    State is partitioned by hour and user, so no single task holds an hour's full set of visitors.
    """
    events = keep_events(job.parse(BEHAVIOR, lines), "behavior", behavior)
    totals = _get_hourly_table(job, "visitors", "visitors bigint")

    def update_counts(new_visitors: DataFrame, batch_id: int) -> None:
        increments = job.cached(
            new_visitors.groupBy("window_end").agg(F.count("*").alias("visitors"))
        )
        add_to_counts(totals, increments, "visitors", batch_id)

    job.process(
        deduplicate_window_members(apply_max_lateness(job, events), "user_id", HOURLY),
        update_counts,
    )
    return totals.read()


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behavior lines and return exact hourly visitor counts."""
    job = Job.in_shared_folder(spark, "unique_visitors")
    return run_unique_visitors(job, stream_feed(spark, data_dir, BEHAVIOR))


def run_unique_visitors_bitmap(
    job: Job, lines: DataFrame, bits: int = BITMAP_BITS
) -> DataFrame:
    """Count visitors per hour in a bitmap of ``bits`` bits, a power of two. Upserts ``visitors``.

    State per hour is bounded by the bitmap size, but hash collisions cause undercounting. Each
    micro-batch recomputes the totals for the affected hours.
    """
    offset = bitmap_offset(F.col("user_id"), bits)
    views = keep_events(job.parse(BEHAVIOR, lines), "behavior", VIEW)
    chunks = build_bitmap_chunks(
        apply_max_lateness(job, views), [event_window(HOURLY)], offset
    )
    chunk_counts = job.keyed_table(
        "history/bitmap_pieces",
        "window_end timestamp, piece bigint, set_bits bigint",
        ["window_end", "piece"],
        dated_by="window_end",
    )
    totals = _get_hourly_table(job, "visitors", "visitors bigint")

    def update_counts(updated_chunks: DataFrame, batch_id: int) -> None:
        days = chunk_counts.append(updated_chunks, batch_id)
        bitmaps = chunk_counts.read(
            days,
            part=filter_by_keys(chunk_counts.written_by(batch_id, days), "window_end"),
        )
        totals.append(
            bitmaps.groupBy("window_end").agg(F.sum("set_bits").alias("visitors")),
            batch_id,
        )

    job.process(chunks.withColumn("window_end", F.col("window.end")), update_counts)
    return totals.read()


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behavior lines and return hourly visitor counts estimated with a bitmap of 2^29 bits."""
    job = Job.in_shared_folder(spark, "unique_visitors_bitmap")
    return run_unique_visitors_bitmap(job, stream_feed(spark, data_dir, BEHAVIOR))


def run_running_visitors(job: Job, events: DataFrame) -> DataFrame:
    """Emit the hour's running visitor count for each new visitor, in arrival order. Writes ``rises``."""
    views = drop_nulls(keep_events(events, "behavior", VIEW), "user_id", "ts")
    first_view_log = job.log_table(
        "history/sightings", "window_end timestamp, user_id bigint, seq bigint"
    )
    running_count_log = job.log_table(
        "rises", f"{first_view_log.schema}, visitors_so_far bigint"
    )
    totals = _get_hourly_table(job, "visitors", "visitors bigint")

    def append_running_counts(new_visitors: DataFrame, batch_id: int) -> None:
        numbered = with_row_number(new_visitors, ["window_end"], ["seq"], "arrival")
        with_prior_totals = lookup_join(
            numbered,
            read_stored_windows(totals, new_visitors, batch_id),
            ["window_end"],
            "left",
        )
        running_total = F.col("arrival") + F.coalesce("visitors", F.lit(0))
        running_count_log.append(
            with_prior_totals.withColumn("visitors_so_far", running_total), batch_id
        )
        add_to_counts(
            totals, new_visitors.withColumn("visitors", F.lit(1)), "visitors", batch_id
        )

    # Materialize each batch first: stateful batches run without adaptive query execution, which the peak hour needs.
    first_views = deduplicate_window_members(
        apply_max_lateness(job, views), "user_id", HOURLY
    )
    job.process(
        first_views,
        first_view_log.stored,
        enforce_arrival_order(job),
        append_running_counts,
    )
    return running_count_log.read()


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return the running visitor counts within each hour."""
    job = Job.in_shared_folder(spark, "running_visitors")
    return run_running_visitors(job, stream_table(spark, data_dir, "behavior_log"))


def run_hourly_counts(job: Job, logged: DataFrame, lines: DataFrame) -> DataFrame:
    """Backfill hourly views and visitors from the logged events, then upsert the hours affected by new lines.

    In ``hourly_counts``, ``change_kind`` indicates whether an hour was ``kept``, ``updated`` or ``inserted``.
    """
    counts = _get_hourly_table(
        job, "hourly_counts", "views bigint, visitors bigint, change_kind string"
    )
    history = EventHistory(job, "user_views", DependencyWindow([]), time="window_end")

    def upsert(events: DataFrame, batch_id: int, streamed: bool = True) -> None:
        views = drop_nulls(keep_events(events, "behavior", VIEW), "ts")
        user_counts = (
            views.groupBy(hour_end(), "user_id")
            .count()
            .withColumn("streamed", F.lit(streamed))
        )
        refresh = history.add(user_counts, batch_id)
        change_kind = (
            F.when(F.every("streamed"), "inserted")
            .when(F.some("streamed"), "updated")
            .otherwise("kept")
        )
        hourly_totals = refresh.events.groupBy("window_end").agg(
            F.sum("count").alias("views"),
            F.count_distinct("user_id").alias("visitors"),
            change_kind.alias("change_kind"),
        )
        refresh.publish(counts, hourly_totals)

    job.load_once(lambda batch_id: upsert(logged, batch_id, streamed=False))
    job.process(
        BEHAVIOR.inspect(lines),
        well_formed(job, BEHAVIOR),
        route_late_events(job),
        upsert,
    )
    return counts.read()


def upsert_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly views and visitors from the behavior log, incrementally updated with the raw behavior lines."""
    job = Job.in_shared_folder(spark, "hourly_counts")
    behavior_log = read_table(spark, data_dir, "behavior_log")
    return run_hourly_counts(job, behavior_log, stream_feed(spark, data_dir, BEHAVIOR))
