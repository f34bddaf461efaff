"""Streaming jobs that reconcile and monitor payment provider receipts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import MINUTE, ZERO, shift_timestamp
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.payments.reconciliation import (
    MATCHED,
    RECEIPT_TOLERANCE_AFTER,
    RECEIPT_TOLERANCE_BEFORE,
    STATUSES,
    is_valid_payment,
    reconcile,
)
from shopsignal.sources.feeds import ORDER, RECEIPT
from shopsignal.sources.lines import stream_feed
from shopsignal.sources.tables import stream_table
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import route_late_events, well_formed
from shopsignal.streaming.job import Job
from shopsignal.streaming.outputs import RoutedOutputs
from shopsignal.streaming.watermarks import (
    OnTimeEvents,
    activity_window,
    with_bounded_watermark,
)

TRANSACTION_FEEDS = (ORDER, RECEIPT)
TRANSACTION_LATENESS = 15 * MINUTE
INACTIVITY_THRESHOLD = 30 * MINUTE
# Each minute of allowed lateness delays an alert by one minute.
INACTIVITY_ALERT_LATENESS = 5 * MINUTE
RECONCILED_SCHEMA = (
    "status string, tx_id string, pay_seq bigint, order_id bigint, pay_ts timestamp, "
    "receipt_seq bigint, pay_channel string, receipt_ts timestamp, ts timestamp"
)


def filter_transactions(records: DataFrame) -> DataFrame:
    """Filter the combined order and receipt feeds to valid payments and all receipts."""
    transactions = records.filter((F.col("feed") == RECEIPT.name) | is_valid_payment())
    return transactions.select("feed", "seq", "order_id", "tx_id", "pay_channel", "ts")


def match_deadline() -> Column:
    """Return the latest timestamp a record from the other feed can have and still match this payment or receipt."""
    is_payment = F.col("order_id").isNotNull()
    return F.when(is_payment, shift_timestamp("ts", RECEIPT_TOLERANCE_AFTER)).otherwise(
        shift_timestamp("ts", RECEIPT_TOLERANCE_BEFORE)
    )


def create_transaction_history(job: Job) -> EventHistory:
    tolerances = [RECEIPT_TOLERANCE_BEFORE, RECEIPT_TOLERANCE_AFTER]
    return EventHistory(
        job,
        "transactions",
        DependencyWindow(["tx_id"], max(tolerances), max(tolerances)),
        waits=tolerances,
    )


def _reconcile(events: DataFrame, lateness: timedelta = ZERO) -> DataFrame:
    payments, receipts = (
        with_bounded_watermark(keep_events(events, "feed", feed.name), lateness)
        for feed in TRANSACTION_FEEDS
    )
    return reconcile(
        payments.drop("feed", "pay_channel"), receipts.drop("feed", "order_id")
    )


def run_reconcile_payments(
    job: Job, order_lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Reconcile the order and receipt streams, regardless of how far either lags behind.

    Writes ``matched``, ``unmatched_payment`` and ``unmatched_receipt``. A row is reported as unmatched only once
    both feeds have passed its deadline, and is retracted if a matching record arrives later.
    """
    outputs = RoutedOutputs(
        job,
        "status",
        STATUSES,
        RECONCILED_SCHEMA,
        ["pay_seq", "receipt_seq"],
        dated_by="ts",
    )
    clock = EventClock(job, TRANSACTION_FEEDS)
    history = create_transaction_history(job)

    def reconcile_batch(batch: DataFrame, batch_id: int) -> None:
        progress = clock.advance(drop_future_events(batch), batch_id)
        refresh = history.add(filter_transactions(batch), batch_id, progress)
        reconciled = _reconcile(refresh.events).withColumn(
            "ts", F.coalesce("pay_ts", "receipt_ts")
        )
        is_resolved = (F.col("status") == MATCHED) | progress.has_passed(
            shift_timestamp(match_deadline(), timedelta.resolution)
        )
        outputs.route(reconciled.filter(is_resolved), refresh.publish)

    lines = union_by_name(ORDER.inspect(order_lines), RECEIPT.inspect(receipt_lines))
    job.process_and_close(
        lines,
        well_formed(job, *TRANSACTION_FEEDS),
        route_late_events(job, TRANSACTION_FEEDS),
        reconcile_batch,
    )
    return outputs.read().drop("ts")


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed payments and receipts, returning matches and unmatched rows from both sides."""
    job = Job.in_shared_folder(spark, "reconcile_payments")
    return run_reconcile_payments(
        job, stream_feed(spark, data_dir, ORDER), stream_feed(spark, data_dir, RECEIPT)
    )


def run_closed_reconciliation(
    job: Job, order_lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Match payments with receipts in a stream-stream join, and append the results to ``reconciled``.

    Unlike ``run_reconcile_payments``, it never retracts a row and keeps state only for pending rows, which
    it returns as ``is_open``. Rows more than ``max_lateness`` (15 minutes by default) behind the slower
    feed go to ``too_late``.
    """
    feed_streams = zip(TRANSACTION_FEEDS, (order_lines, receipt_lines))
    records = union_by_name(
        *(
            job.parse(feed, lines).withColumn("feed", F.lit(feed.name))
            for feed, lines in feed_streams
        )
    )
    on_time_events = OnTimeEvents(
        job, filter_transactions(records), TRANSACTION_LATENESS, TRANSACTION_FEEDS
    )
    return on_time_events.append_closed(
        "reconciled", lambda events: _reconcile(events, on_time_events.lateness)
    )


def closed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed payments and receipts, returning matches and both expired and pending unmatched rows."""
    job = Job.in_shared_folder(spark, "closed_reconciliation")
    return run_closed_reconciliation(
        job, stream_feed(spark, data_dir, ORDER), stream_feed(spark, data_dir, RECEIPT)
    )


def run_silent_pay_channels(
    job: Job, receipts: DataFrame, silence: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Append an alert to ``alarms`` whenever a payment channel has sent no receipt for longer than ``silence``.

    Receipts from other channels advance the watermark, so the alert fires while the channel is still down.
    Receipts more than ``max_lateness`` late (five minutes by default) go to ``too_late``. Pending alerts,
    which will fire if a channel sends no further receipts, are returned as ``is_open``.
    """
    on_time_events = OnTimeEvents(
        job, drop_nulls(receipts, "pay_channel", "ts"), INACTIVITY_ALERT_LATENESS
    )

    def build_alerts(events: DataFrame) -> DataFrame:
        sessions = with_bounded_watermark(events, on_time_events.lateness).groupBy(
            "pay_channel", activity_window(silence)
        )
        return sessions.agg(
            shift_timestamp(F.max("ts"), silence).alias("alarm_ts"),
            F.min("ts").alias("active_since"),
            F.count("*").alias("receipts"),
        ).drop("session_window")

    return on_time_events.append_closed("alarms", build_alerts)


def silent_pay_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a payment channel in the receipt log was inactive for over 30 minutes."""
    job = Job.in_shared_folder(spark, "silent_pay_channels")
    return run_silent_pay_channels(job, stream_table(spark, data_dir, "receipt_log"))
