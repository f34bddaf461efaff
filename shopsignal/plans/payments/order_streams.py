"""Streaming jobs that monitor order payment deadlines.

A continuously running job emits a timeout only after event time has passed the deadline. A payment
that arrives after that still corrects the result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import MINUTE, ZERO
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.payments.order_book import OrderStateStore
from shopsignal.plans.payments.orders import (
    LABELS,
    PAYMENT_TIMEOUT,
    filter_create_and_pay_events,
    classify_create_events,
    aggregate_order_milestones,
    with_order_status,
    classify_order_outcome,
)
from shopsignal.sources.feeds import ORDER
from shopsignal.sources.lines import stream_feed
from shopsignal.sources.tables import read_table
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import route_late_events, well_formed
from shopsignal.streaming.job import Job
from shopsignal.streaming.outputs import RoutedOutputs
from shopsignal.streaming.tables import filter_by_clustered_ids
from shopsignal.streaming.watermarks import (
    OnTimeEvents,
    activity_window,
    with_bounded_watermark,
)

ORDER_LATENESS = 15 * MINUTE
VERDICT_SCHEMA = "seq bigint, order_id bigint, label string, msg string, ts timestamp"
MILESTONE_SCHEMA = "order_id bigint, create_ts timestamp, pay_ts timestamp"


def run_order_timeouts(job: Job, lines: DataFrame) -> DataFrame:
    """Classify each create event in a stream of order lines as ``paid`` within 15 minutes or ``timeout``.

    Each label has its own output.
    """
    outputs = RoutedOutputs(
        job, "label", LABELS, VERDICT_SCHEMA, ["seq"], dated_by="ts"
    )
    clock = EventClock(job)
    history = EventHistory(
        job,
        "orders",
        DependencyWindow(["order_id"], ahead=PAYMENT_TIMEOUT),
        waits=[PAYMENT_TIMEOUT],
    )

    def classify_batch(batch: DataFrame, batch_id: int) -> None:
        progress = clock.advance(drop_future_events(batch), batch_id)
        events = filter_create_and_pay_events(batch).select(
            "seq", "order_id", "event_type", "ts"
        )
        refresh = history.add(events, batch_id, progress)
        is_resolved = (F.col("label") == "paid") | progress.has_passed("deadline_ts")
        outputs.route(
            classify_create_events(refresh.events).filter(is_resolved), refresh.publish
        )

    job.process_and_close(
        ORDER.inspect(lines),
        well_formed(job, ORDER),
        route_late_events(job),
        classify_batch,
    )
    return outputs.read().drop("ts")


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every create event in the landed order feed as paid or timed out."""
    return run_order_timeouts(
        Job.in_shared_folder(spark, "order_timeouts"),
        stream_feed(spark, data_dir, ORDER),
    )


def run_order_audit(job: Job, lines: DataFrame) -> DataFrame:
    """Assign each order one of four outcomes, even if its payment is late, precedes creation or has no create event.

    Orders paid in time go to ``paid`` and the rest to ``timeout``. An order whose outcome changes is
    retracted from its previous output.
    """
    schema = f"{MILESTONE_SCHEMA}, label string, msg string"
    outputs = RoutedOutputs(
        job, "label", LABELS, schema, ["order_id"], clustered_by="order_id"
    )
    state_store = OrderStateStore(job)

    def audit_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = with_order_status(state_store.update(batch, batch_id))
        outputs.route(
            outcomes, lambda table, df: table.replace_ids(outcomes, df, batch_id)
        )

    job.process_and_close(
        ORDER.inspect(lines),
        well_formed(job, ORDER),
        route_late_events(job),
        audit_batch,
    )
    return outputs.read()


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every order in the landed order feed."""
    return run_order_audit(
        Job.in_shared_folder(spark, "order_audit"), stream_feed(spark, data_dir, ORDER)
    )


def run_closed_order_audit(
    job: Job, lines: DataFrame, grace: timedelta = ZERO
) -> DataFrame:
    """Append an order's outcome and evict its state once it has been inactive for 15 minutes plus ``grace``.

    Writes ``outcomes``. Unlike ``run_order_audit``, it retains only recent orders and never retracts a row, so a
    payment after eviction is reported as having no create event. Events more than ``max_lateness`` late
    (15 minutes by default) go to ``too_late``. Orders whose session has not closed are returned as ``is_open``.
    """
    on_time_events = OnTimeEvents(
        job, filter_create_and_pay_events(job.parse(ORDER, lines)), ORDER_LATENESS
    )

    def compute_outcomes(events: DataFrame) -> DataFrame:
        session_window = activity_window(PAYMENT_TIMEOUT + grace)
        return with_order_status(
            aggregate_order_milestones(
                with_bounded_watermark(events, on_time_events.lateness), session_window
            )
        )

    return on_time_events.append_closed("outcomes", compute_outcomes)


def closed_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order outcomes for both closed and open sessions in the landed order feed."""
    job = Job.in_shared_folder(spark, "closed_order_audit")
    return run_closed_order_audit(job, stream_feed(spark, data_dir, ORDER))


def run_order_status(job: Job, logged: DataFrame, lines: DataFrame) -> DataFrame:
    """Bootstrap ``order_status`` from the order log, then upsert from a stream of order lines.

    ``old_status`` preserves the status from the initial load and is null for orders seen only in the stream.
    """
    schema = f"{MILESTONE_SCHEMA}, old_status string, status string"
    status_table = job.keyed_table(
        "order_status", schema, ["order_id"], clustered_by="order_id"
    )

    def load_initial_statuses(batch_id: int) -> None:
        status_table.append(
            aggregate_order_milestones(logged).withColumns(
                {
                    "old_status": classify_order_outcome(),
                    "status": classify_order_outcome(),
                }
            ),
            batch_id,
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = job.cached(aggregate_order_milestones(batch))
        existing = status_table.read(
            before=batch_id, part=filter_by_clustered_ids(updates, "order_id")
        )
        merged = (
            union_by_name(existing, updates)
            .groupBy("order_id")
            .agg(
                *(
                    F.min(col_name).alias(col_name)
                    for col_name in ("create_ts", "pay_ts", "old_status")
                )
            )
        )
        status_table.append(
            merged.withColumn("status", classify_order_outcome()), batch_id
        )

    job.load_once(load_initial_statuses)
    job.process(
        ORDER.inspect(lines),
        well_formed(job, ORDER),
        route_late_events(job),
        upsert_batch,
    )
    return status_table.read()


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order's status after loading the order log and upserting the landed order feed."""
    job = Job.in_shared_folder(spark, "order_status")
    return run_order_status(
        job,
        read_table(spark, data_dir, "order_log"),
        stream_feed(spark, data_dir, ORDER),
    )
