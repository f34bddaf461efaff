"""The rule that an order must be paid within 15 minutes of its creation, and reports built on it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import (
    MINUTE,
    ZERO,
    calendar_day,
    hour_end,
    seconds_between,
    shift_timestamp,
)
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.lanes import estimate_lane_count
from shopsignal.operators.sequences import match_followed_by
from shopsignal.operators.windows import RANGE_ENDS, sum_ranges, tumbling_windows
from shopsignal.sources.tables import read_table

PAYMENT_TIMEOUT = 15 * MINUTE

# Downstream consumers depend on these exact outcome messages. TIMEOUT_PREFIX is followed by epoch milliseconds.
PAID = "paid successfully"
PAID_LATE = "paid but already timeout"
NOT_PAID = "order timeout"
NOT_CREATED = "paid but create not found log"
TIMEOUT_PREFIX = "timeout："

LABELS = ("paid", "timeout")
CANDIDATE_DEADLINE_MINUTES = (1, 2, 5, 10, 15, 20, 30, 60, 120)
LATENCY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of a quantile is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 2000


def is_create_event() -> Column:
    return F.col("event_type") == "create"


def is_pay_event() -> Column:
    return F.col("event_type") == "pay"


def filter_create_and_pay_events(events: DataFrame) -> DataFrame:
    return drop_nulls(events, "order_id", "ts").filter(
        is_create_event() | is_pay_event()
    )


def aggregate_order_milestones(events: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the earliest ``create_ts`` and ``pay_ts`` (null if absent), grouped by order and any ``group_cols``."""
    create_ts, pay_ts = (
        F.min(F.when(condition, F.col("ts")))
        for condition in (is_create_event(), is_pay_event())
    )
    grouped_events = filter_create_and_pay_events(events).groupBy(
        "order_id", *group_cols
    )
    return grouped_events.agg(
        create_ts.alias("create_ts"), pay_ts.alias("pay_ts")
    ).select("order_id", "create_ts", "pay_ts")


def is_paid_in_time(timeout: timedelta = PAYMENT_TIMEOUT) -> Column:
    """Return whether the order was paid before its deadline. A payment exactly at the deadline is late."""
    return F.coalesce(
        F.col("pay_ts") < shift_timestamp("create_ts", timeout), F.lit(False)
    )


def classify_order_outcome(timeout: timedelta = PAYMENT_TIMEOUT) -> Column:
    """Map an order's ``create_ts`` and ``pay_ts`` to one of the four outcome messages."""
    return (
        F.when(F.col("pay_ts").isNull(), NOT_PAID)
        .when(F.col("create_ts").isNull(), NOT_CREATED)
        .when(is_paid_in_time(timeout), PAID)
        .otherwise(PAID_LATE)
    )


def _build_label_columns(message: Column) -> dict[str, Column]:
    return {
        "label": F.when(message == PAID, "paid").otherwise("timeout"),
        "msg": message,
    }


def with_order_status(
    milestones: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    grace: timedelta | None = None,
) -> DataFrame:
    """Add each order's outcome as ``label`` and ``msg``.

    If ``grace`` is set, a create event expires that long after its deadline and a pay event that long after its
    timestamp. If either expires before the other occurs, they are reported as two separate rows.
    """
    if grace is not None:
        create_ts = F.col("create_ts")
        pay_ts = F.col("pay_ts")
        null_ts = F.lit(None).cast("timestamp")
        is_expired = (pay_ts > shift_timestamp(create_ts, timeout + grace)) | (
            create_ts > shift_timestamp(pay_ts, grace)
        )
        split_rows = F.array(
            F.struct(create_ts, null_ts.alias("pay_ts")),
            F.struct(null_ts.alias("create_ts"), pay_ts),
        )
        output_rows = F.when(is_expired, split_rows).otherwise(
            F.array(F.struct(create_ts, pay_ts))
        )
        milestones = milestones.select("order_id", F.inline(output_rows))
    return milestones.withColumns(_build_label_columns(classify_order_outcome(timeout)))


def classify_create_events(
    events: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Label each ``create`` event by whether a ``pay`` event for the same order follows before ``deadline_ts``."""
    matches = match_followed_by(
        events, ["order_id"], is_create_event(), is_pay_event(), timeout
    )
    timeout_message = F.concat(F.lit(TIMEOUT_PREFIX), F.unix_millis("deadline_ts"))
    message = F.when(F.col("second_ts").isNotNull(), PAID).otherwise(timeout_message)
    return matches.withColumns(_build_label_columns(message)).select(
        "seq", "order_id", "label", "msg", "ts", "deadline_ts"
    )


def read_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_order_milestones(read_table(spark, data_dir, "order_log"))


def _payment_latency_seconds() -> Column:
    """Return the seconds from creation to payment: 0 if payment precedes creation, null if unpaid."""
    seconds = seconds_between("create_ts", "pay_ts")
    return F.when(seconds < 0, 0.0).otherwise(seconds)


def order_audit_no_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes as an alert feed. Orders expire at their deadline, so a late payment raises a second alert."""
    decided_ts = F.coalesce(
        "pay_ts", shift_timestamp("create_ts", PAYMENT_TIMEOUT)
    ).alias("decided_ts")
    return with_order_status(read_milestones(spark, data_dir), grace=ZERO).select(
        "order_id", "msg", "label", decided_ts
    )


def order_conversion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time, late and unpaid order counts, conversion rate and median payment latency per creation hour.

    The median is computed from a latency histogram to avoid shuffling all of a busy hour's orders to one task.
    """
    latency = F.col("wait")
    order_count = F.col("count")
    histogram = (
        drop_nulls(read_milestones(spark, data_dir), "create_ts")
        .groupBy(hour_end("create_ts"), _payment_latency_seconds().alias("wait"))
        .count()
    )

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, order_count).otherwise(0))

    hour_window = Window.partitionBy("window_end")
    paid_count = count_orders_if(latency.isNotNull())
    midpoint_offset = 2 * paid_count.over(
        hour_window.orderBy(latency)
    ) - paid_count.over(hour_window)
    median = (
        F.min(F.when(F.col("past_half") >= 0, latency))
        + F.min(F.when(F.col("past_half") > 0, latency))
    ) / 2
    is_on_time = latency < PAYMENT_TIMEOUT.total_seconds()
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy("window_end")
        .agg(
            F.sum(order_count).alias("created"),
            count_orders_if(is_on_time).alias("paid_in_time"),
            count_orders_if(~is_on_time).alias("paid_late"),
            count_orders_if(latency.isNull()).alias("unpaid"),
            (count_orders_if(is_on_time) / F.sum(order_count)).alias("conversion"),
            median.alias("median_wait_seconds"),
        )
    )


def payment_deadline_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate deadline, count the orders that would time out and how many of those are paid late."""
    order_count = F.count("*")
    paid_count = F.count("pay_ts")

    def build_deadline_metrics(minutes: int) -> Column:
        on_time_count = F.count_if(is_paid_in_time(minutes * MINUTE))
        return F.struct(
            F.lit(minutes).alias("deadline_minutes"),
            order_count.alias("created"),
            on_time_count.alias("paid_in_time"),
            (paid_count - on_time_count).alias("paid_late"),
            (order_count - paid_count).alias("unpaid"),
            (order_count - on_time_count).alias("timed_out"),
            (F.count_if(is_paid_in_time()) - on_time_count).alias("extra_timeouts"),
            F.try_divide(order_count - on_time_count, order_count).alias(
                "timeout_rate"
            ),
        )

    deadline_metrics = F.array(
        *map(build_deadline_metrics, CANDIDATE_DEADLINE_MINUTES)
    ).alias("deadlines")
    return (
        drop_nulls(read_milestones(spark, data_dir), "create_ts")
        .agg(deadline_metrics)
        .select(F.inline("deadlines"))
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary, and how many of them will time out."""
    minute_windows = tumbling_windows(MINUTE)

    def ceil_to_minute_index(ts: Column | str) -> Column:
        return minute_windows.first(shift_timestamp(ts, -timedelta.resolution))

    window_ranges = drop_nulls(read_milestones(spark, data_dir), "create_ts").select(
        ceil_to_minute_index("create_ts").alias("first_window"),
        (
            ceil_to_minute_index(
                F.least("pay_ts", shift_timestamp("create_ts", PAYMENT_TIMEOUT))
            )
            - 1
        ).alias("last_window"),
        F.lit(1).alias("open_orders"),
        (~is_paid_in_time()).cast("int").alias("will_time_out"),
    )
    num_lanes = estimate_lane_count(
        read_table(spark, data_dir, "order_log"), RANGE_ENDS
    )
    backlog = minute_windows.expand(
        sum_ranges(window_ranges, [], ["open_orders", "will_time_out"], num_lanes)
    )
    return backlog.withColumnRenamed("window_end", "minute_ts")


def approx_pay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of creation-to-payment latency, for evaluating the deadline."""
    quantiles = F.percentile_approx(
        _payment_latency_seconds(), list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(col_name)
        for index, col_name in enumerate(LATENCY_QUANTILES)
    )
    return (
        drop_nulls(read_milestones(spark, data_dir), "create_ts", "pay_ts")
        .groupBy(calendar_day("create_ts").alias("event_day"))
        .agg(F.count("*").alias("paid_orders"), *quantile_cols)
    )
