"""App promotion metrics by channel. Here ``user_id`` identifies a device, not an account."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, SECOND, ZERO, shift_timestamp
from shopsignal.operators.filters import drop_events, keep_events, drop_nulls
from shopsignal.operators.funnels import moment, join_next_step
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.operators.windows import sliding_windows
from shopsignal.plans.behavior import has_behavior
from shopsignal.sources.tables import SCHEMAS, read_table, stream_table
from shopsignal.storage import materialize
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.intake import enforce_arrival_order, route_late_events
from shopsignal.streaming.job import Job
from shopsignal.streaming.panes import ClosedCounts, Panes, publish_counts
from shopsignal.streaming.watermarks import apply_max_lateness

CHANNEL_WINDOWS = sliding_windows(DAY, 5 * SECOND)
ACTIVITY_SCHEMA = "window_start timestamp, window_end timestamp, channel string, behavior string, events bigint"
STEPS_AFTER_VIEW = {
    "downloaded": "download",
    "installed": "install",
    "uninstalled": "uninstall",
}
ATTRIBUTION_WINDOW = DAY
EVENT_DEDUP_KEYS = ["user_id", "behavior", "channel", "ts"]


def _filter_countable_events(events: DataFrame) -> DataFrame:
    return drop_nulls(drop_events(events, "behavior", "uninstall"), "channel")


def _create_channel_panes(job: Job) -> Panes:
    return Panes(job, CHANNEL_WINDOWS, ["channel string", "behavior string"], "events")


def run_channel_activity(job: Job, events: DataFrame) -> DataFrame:
    """Count promotion events per channel and behavior in one-day windows that slide every five seconds.

    Uninstalls are excluded. A window is written to ``activity`` when event time passes its end or the input ends,
    and is updated if a late event arrives.
    """
    clock = EventClock(job)
    panes = _create_channel_panes(job)
    activity_table = job.keyed_table(
        "activity", ACTIVITY_SCHEMA, ["window_end", *panes.keys], dated_by="window_end"
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        batch = job.cached(batch.select(*panes.keys, "ts"))
        publish_counts(
            panes,
            activity_table,
            _filter_countable_events(batch),
            clock.advance(drop_future_events(batch), batch_id),
            batch_id,
        )

    job.process_and_close(
        drop_nulls(events, "ts"), route_late_events(job), update_counts
    )
    return activity_table.read()


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing log events per channel, behavior and one-day sliding window."""
    job = Job.in_shared_folder(spark, "channel_activity")
    return run_channel_activity(job, stream_table(spark, data_dir, "marketing_log"))


def run_closed_channel_counts(
    job: Job, events: DataFrame, delay: timedelta = ZERO
) -> DataFrame:
    """Append each one-day sliding window to ``counts`` once, when an event ``delay`` past its end arrives.

    Unlike ``run_channel_activity``, emitted counts are final: an event that is late for any of its windows is written to
    ``too_late``. Windows that are still open are also returned, with a null ``closed_seq``.
    """
    counts_table = job.log_table(
        "counts", f"{ACTIVITY_SCHEMA}, closed_seq bigint", dated_by="window_end"
    )
    counts = ClosedCounts(job, _create_channel_panes(job), counts_table, delay)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        counts.add(job.cached(batch), _filter_countable_events, batch_id)

    job.process(drop_nulls(events, "ts"), enforce_arrival_order(job), update_counts)
    return counts.read()


def closed_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing log events per channel, behavior and one-day sliding window, as of window close."""
    job = Job.in_shared_folder(spark, "closed_channel_counts", console=True)
    return run_closed_channel_counts(
        job, stream_table(spark, data_dir, "marketing_log")
    )


def run_dedup_marketing(job: Job, events: DataFrame) -> DataFrame:
    """Deduplicate redelivered and resent promotion events, keeping the smallest ``seq``. Writes to ``events``."""
    events_table = job.keyed_table(
        "events", SCHEMAS["marketing_log"], EVENT_DEDUP_KEYS, dated_by="ts"
    )
    deduplicated = (
        apply_max_lateness(job, drop_nulls(events, "ts"))
        .groupBy(EVENT_DEDUP_KEYS)
        .agg(F.min("seq").alias("seq"))
    )
    job.process(deduplicated, events_table.append)
    return events_table.read()


def stream_dedup_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the marketing log and return its deduplicated events."""
    job = Job.in_shared_folder(spark, "dedup_marketing")
    return run_dedup_marketing(job, stream_table(spark, data_dir, "marketing_log"))


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices at each stage of the ordered view, download, install, uninstall funnel, by first-view channel."""
    marketing_log = read_table(spark, data_dir, "marketing_log")
    events = drop_nulls(marketing_log, *marketing_log.columns)
    first_view = F.min(moment(has_behavior("view"), "channel")).alias("view")
    devices = keep_events(events, "behavior", "view").groupBy("user_id").agg(first_view)
    devices = materialize(
        devices.select(
            "user_id", "view.channel", F.struct("view.ts", "view.seq").alias("at")
        )
    )
    stages = {"viewed": devices}
    for stage, behavior in STEPS_AFTER_VIEW.items():
        converted = join_next_step(
            devices,
            events,
            ["user_id"],
            has_behavior(behavior),
            after="at",
            name="next",
        )
        stages[stage] = devices = materialize(
            converted.select("user_id", "channel", F.col("next").alias("at"))
        )
    stage_flags = union_by_name(
        *(df.select("channel", F.lit(1).alias(stage)) for stage, df in stages.items())
    )
    funnel = stage_flags.groupBy("channel").agg(
        *(F.count(stage).alias(stage) for stage in stages)
    )
    return funnel.withColumn("install_rate", F.col("installed") / F.col("viewed"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each device's first install to the first and last channels it viewed in the preceding 24 hours."""
    events = drop_nulls(read_table(spark, data_dir, "marketing_log"), "user_id", "ts")
    installs = (
        keep_events(events, "behavior", "install")
        .groupBy("user_id")
        .agg(F.min("ts").alias("install_ts"))
    )
    views = drop_nulls(keep_events(events, "behavior", "view"), "channel").distinct()
    touchpoint = moment(
        F.col("ts").between(
            shift_timestamp("install_ts", -ATTRIBUTION_WINDOW), F.col("install_ts")
        ),
        "channel",
    )
    return (
        union_by_name(installs, lookup_join(views, installs, ["user_id"]))
        .groupBy("user_id", "install_ts")
        .agg(
            F.count(touchpoint).alias("touches"),
            F.min(touchpoint)["channel"].alias("first_channel"),
            F.max(touchpoint)["channel"].alias("last_channel"),
        )
    )
