"""Alerts for unmatched payments and receipts, without false positives from a lagging feed.

The event clock is the latest event time of the slower feed. It advances record by record, in arrival order,
so the alerts do not depend on batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import (
    asof_join,
    interval_join,
    lookup_join,
    union_by_name,
)
from shopsignal.plans.payments.receipt_streams import (
    TRANSACTION_FEEDS,
    match_deadline,
    create_transaction_history,
    filter_transactions,
)
from shopsignal.plans.payments.reconciliation import (
    RECEIPT_TOLERANCE_AFTER,
    RECEIPT_TOLERANCE_BEFORE,
)
from shopsignal.sources.feeds import ORDER, RECEIPT
from shopsignal.sources.lines import filter_feed_lines
from shopsignal.sources.tables import stream_table
from shopsignal.streaming.clock import EventClock, ClockProgress
from shopsignal.streaming.intake import enforce_arrival_order, well_formed
from shopsignal.streaming.job import Job

LABELS = {ORDER.name: "unmatched pays", RECEIPT.name: "unmatched receipts"}
ALERT_SCHEMA = "seq bigint, label string, tx_id string, deadline_ts timestamp, raised_seq bigint, cleared_seq bigint"


def _with_cleared_seq(events: DataFrame) -> DataFrame:
    """Add ``cleared_seq``, the lowest ``seq`` of an event's matches. Matching deduplicates by feed, id and time."""
    dedup_keys = ["feed", "tx_id", "ts"]
    deduplicated = events.groupBy(dedup_keys).agg(F.min("seq").alias("seq"))
    payments, receipts = (
        keep_events(deduplicated, "feed", feed.name) for feed in TRANSACTION_FEEDS
    )
    pairs = drop_nulls(
        interval_join(
            payments,
            receipts,
            "tx_id",
            RECEIPT_TOLERANCE_BEFORE,
            RECEIPT_TOLERANCE_AFTER,
        ),
        "left",
        "right",
    )
    left, right = F.col("left"), F.col("right")
    match_seqs = pairs.select(
        F.inline(
            F.array(
                left.withField("seq", right["seq"]), right.withField("seq", left["seq"])
            )
        )
    )
    return lookup_join(
        events,
        match_seqs.groupBy(dedup_keys).agg(F.min("seq").alias("cleared_seq")),
        dedup_keys,
        "left",
    )


def _build_unmatched_alerts(
    events: DataFrame, published: DataFrame, ticks: DataFrame, progress: ClockProgress
) -> DataFrame:
    """Return the ``events`` that were unmatched when they expired: on arrival, in an earlier batch or at a tick."""
    deadlines = events.withColumns(
        {
            "event_ts": F.col("ts"),
            "ts": match_deadline(),
            "deadline_ts": match_deadline(),
        }
    )
    with_expiry_tick = asof_join(
        deadlines, ticks, [], forward=True, offset=timedelta.resolution
    )
    deadline_micros = F.unix_micros("deadline_ts")
    raised_seq = F.col("raised_seq")
    cleared_seq = F.col("cleared_seq")
    expiry_seq = (
        F.when(F.col("came_overdue"), F.col("seq"))
        .when(deadline_micros < progress.before, raised_seq)
        .when(deadline_micros < progress.now, F.greatest("seq", "match.seq"))
    )
    is_unmatched_at_close = (
        (deadline_micros >= progress.now)
        & (deadline_micros < progress.horizon)
        & cleared_seq.isNull()
    )
    return (
        with_expiry_tick.join(published.select("seq", "raised_seq"), "seq", "left")
        .withColumns({"raised_seq": expiry_seq, "ts": F.col("event_ts")})
        .filter(
            is_unmatched_at_close
            | raised_seq.isNotNull()
            & (cleared_seq.isNull() | (cleared_seq > raised_seq))
        )
    )


def run_unmatched_alerts(job: Job, landed: DataFrame) -> DataFrame:
    """Alert on an unmatched payment or receipt once both feeds of the landing table have passed its deadline.

    Writes ``unmatched pays`` and ``unmatched receipts``. ``raised_seq`` is the line that triggered the alert, or null
    if the end of the input did. A match that arrives later sets ``cleared_seq`` and appends the alert to ``cleared``.
    """
    schema = f"{ALERT_SCHEMA}, ts timestamp"
    alert_tables = {
        feed: job.keyed_table(label, schema, ["seq"], dated_by="ts")
        for feed, label in LABELS.items()
    }
    cleared_table = job.log_table("cleared", ALERT_SCHEMA)
    clock = EventClock(job, TRANSACTION_FEEDS)
    history = create_transaction_history(job)

    def publish_alerts(records: DataFrame, batch_id: int) -> None:
        progress = clock.advance(records, batch_id)
        new_events = filter_transactions(records).withColumn(
            "came_overdue", F.unix_micros(match_deadline()) < progress.before
        )
        refresh = history.add(new_events, batch_id, progress)
        is_unmatched_on_arrival = F.col("cleared_seq").isNull() | (
            F.col("cleared_seq") > F.col("seq")
        )
        candidates = job.cached(
            _with_cleared_seq(refresh.events).filter(is_unmatched_on_arrival)
        )
        published = union_by_name(*map(refresh.published, alert_tables.values()))
        alerts = job.cached(
            _build_unmatched_alerts(
                candidates,
                published,
                job.cached(clock.ticks(records, batch_id)),
                progress,
            )
        )
        changes = []
        for feed, table in alert_tables.items():
            days = refresh.publish(
                table,
                keep_events(alerts, "feed", feed).withColumn(
                    "label", F.lit(LABELS[feed])
                ),
            )
            changes.append(table.written_by(batch_id, days))
        cleared_table.append(
            drop_nulls(union_by_name(*changes), "cleared_seq"), batch_id
        )

    lines = union_by_name(
        *(feed.inspect(filter_feed_lines(landed, feed)) for feed in TRANSACTION_FEEDS)
    )
    job.process_and_close(
        lines,
        well_formed(job, *TRANSACTION_FEEDS),
        enforce_arrival_order(job),
        publish_alerts,
    )
    return union_by_name(*(table.read() for table in alert_tables.values())).drop("ts")


def stream_unmatched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order and receipt lines and return the alerts raised, including those later cleared."""
    job = Job.in_shared_folder(spark, "unmatched_alerts", console=True)
    return run_unmatched_alerts(job, stream_table(spark, data_dir, "raw_lines"))
