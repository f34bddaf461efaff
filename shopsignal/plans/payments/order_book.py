"""State store of each order's earliest create and pay events, for streaming jobs that classify orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import shift_timestamp
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.payments.orders import (
    PAYMENT_TIMEOUT,
    is_create_event,
    filter_create_and_pay_events,
    is_pay_event,
)
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import filter_by_clustered_ids

ORDER_SCHEMA = (
    "order_id bigint, create_ts timestamp, create_seq bigint, pay_ts timestamp"
)


class OrderStateStore:
    """Order state clustered by ``order_id``. IDs increase over time, so a batch mostly reads recent orders."""

    def __init__(self, job: Job):
        self._orders = job.keyed_table(
            "history/orders", ORDER_SCHEMA, ["order_id"], clustered_by="order_id"
        )
        self._waiting = job.log_table("history/waiting_orders", ORDER_SCHEMA)
        self._job, self._clock = job, EventClock(job)

    def update(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Process a cached micro-batch and return changed or newly timed-out orders, excluding pending ones."""
        progress = self._clock.advance(drop_future_events(events), batch_id)
        changed_orders = self._orders.stored(self._merged(events, batch_id), batch_id)
        orders = changed_orders.union(
            self._waiting.written_by(batch_id - 1).join(
                changed_orders, "order_id", "left_anti"
            )
        )
        is_paid = F.col("pay_ts").isNotNull()
        deadline = shift_timestamp("create_ts", PAYMENT_TIMEOUT)
        pending_orders = orders.filter(
            ~is_paid & (F.unix_micros(deadline) > progress.now)
        )
        self._job.meanwhile(self._waiting.append, pending_orders, batch_id)
        return orders.filter(is_paid | progress.has_passed(deadline))

    def _merged(self, events: DataFrame, batch_id: int) -> DataFrame:
        updates = filter_create_and_pay_events(events).select(
            "order_id",
            F.when(is_create_event(), F.col("ts")).alias("create_ts"),
            F.when(is_create_event(), F.col("seq")).alias("create_seq"),
            F.when(is_pay_event(), F.col("ts")).alias("pay_ts"),
        )
        if not self._orders.is_new(batch_id):
            updates = union_by_name(
                updates,
                self._orders.read(
                    before=batch_id, part=filter_by_clustered_ids(updates, "order_id")
                ),
            )
        first_create = F.min(
            F.when(F.col("create_ts").isNotNull(), F.struct("create_ts", "create_seq"))
        )
        milestones = updates.groupBy("order_id").agg(
            first_create.alias("creation"), F.min("pay_ts").alias("pay_ts")
        )
        return milestones.select("order_id", "creation.*", "pay_ts")
