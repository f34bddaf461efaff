"""Reconcile payments with the receipts reported by payment providers.

A payment and a receipt match if they have the same ``tx_id`` and the receipt is from 3 seconds before to 5 seconds
after the payment, both inclusive. Only the full reconciliation lists every matching pair; the reports need one match
per row and use as-of joins, which stay linear when a transaction id is reused.
"""

import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import (
    SECOND,
    hour_end,
    mean_seconds_between,
    seconds_between,
    shift_timestamp,
)
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.joins import (
    asof_join,
    interval_join,
    lookup_join,
    nearest_join,
    union_by_name,
)
from shopsignal.operators.sequences import pair_consecutive_events
from shopsignal.plans.payments.orders import (
    is_pay_event,
    is_paid_in_time,
    read_milestones,
)
from shopsignal.sources.tables import read_table

RECEIPT_TOLERANCE_BEFORE = 3 * SECOND
RECEIPT_TOLERANCE_AFTER = 5 * SECOND

MATCHED, UNMATCHED_PAYMENT, UNMATCHED_RECEIPT = STATUSES = (
    "matched",
    "unmatched_payment",
    "unmatched_receipt",
)


def is_valid_payment() -> Column:
    """Return whether an order event is a ``pay`` event with a non-empty ``tx_id``."""
    return is_pay_event() & (F.col("tx_id") != "")


def valid_payments(order_events: DataFrame) -> DataFrame:
    return (
        drop_nulls(order_events, "ts")
        .filter(is_valid_payment())
        .select("seq", "order_id", "tx_id", "ts")
    )


def _match_status(pay_seq_col: str, receipt_seq_col: str) -> Column:
    unmatched = F.when(F.isnull(receipt_seq_col), UNMATCHED_PAYMENT).when(
        F.isnull(pay_seq_col), UNMATCHED_RECEIPT
    )
    return unmatched.otherwise(MATCHED).alias("status")


def reconcile(
    payments: DataFrame,
    receipts: DataFrame,
    before: timedelta = RECEIPT_TOLERANCE_BEFORE,
    after: timedelta = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Return all matched pairs, unmatched payments and unmatched receipts, labeled by ``status``.

    Streaming inputs must have watermarks.
    """
    return interval_join(payments, receipts, "tx_id", before, after).select(
        _match_status("left.seq", "right.seq"),
        F.coalesce("left.tx_id", "right.tx_id").alias("tx_id"),
        F.col("left.seq").alias("pay_seq"),
        "left.order_id",
        F.col("left.ts").alias("pay_ts"),
        F.col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
        F.col("right.ts").alias("receipt_ts"),
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_payments(read_table(spark, data_dir, "order_log"))


def _read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_nulls(read_table(spark, data_dir, "receipt_log"), "ts")


def _with_first_match(
    df: DataFrame, candidates: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Add ``match``: the earliest candidate with the same ``tx_id`` in ``[ts - before, ts + after]``, or null."""
    joined = asof_join(df, candidates, ["tx_id"], forward=True, offset=-before)
    return joined.withColumn(
        "match",
        F.when(F.col("match.ts") <= shift_timestamp("ts", after), F.col("match")),
    )


def matched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each matching payment and receipt pair in the logs."""
    reconciled = reconcile(
        _read_payments(spark, data_dir), _read_receipts(spark, data_dir)
    )
    return drop_nulls(reconciled, "pay_seq", "receipt_seq").drop("status")


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment and receipt at most once, so nothing is settled twice.

    A transaction's events are ordered by time, payments first on ties. An event can only pair with the previous one.
    """
    events = union_by_name(
        _read_payments(spark, data_dir).withColumn("is_receipt", F.lit(0)),
        drop_nulls(_read_receipts(spark, data_dir), "tx_id").select(
            "seq", "tx_id", "ts", F.lit(1).alias("is_receipt")
        ),
    )
    is_receipt = F.col("is_receipt") == 1
    earliest = F.when(
        is_receipt, shift_timestamp("ts", -RECEIPT_TOLERANCE_AFTER)
    ).otherwise(shift_timestamp("ts", -RECEIPT_TOLERANCE_BEFORE))
    matches_previous = (F.col("previous.is_receipt") != F.col("is_receipt")) & (
        F.col("previous.ts") >= earliest
    )
    return (
        pair_consecutive_events(
            events, ["tx_id"], ["ts", "is_receipt", "seq"], matches_previous
        )
        .groupBy("tx_id", "pair")
        .agg(
            F.max(F.when(~is_receipt, F.col("seq"))).alias("pay_seq"),
            F.max("order_id").alias("order_id"),
            F.max(F.when(is_receipt, F.col("seq"))).alias("receipt_seq"),
        )
        .select(
            _match_status("pay_seq", "receipt_seq"),
            "tx_id",
            "pay_seq",
            "order_id",
            "receipt_seq",
        )
    )


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no receipt within tolerance, each with its nearest receipt and the likely cause."""

    def build_candidate(side: str) -> Column:
        gap = seconds_between("ts", f"{side}.ts")
        return F.when(
            gap.isNotNull(),
            F.struct(F.abs(gap).alias("distance"), f"{side}.seq", gap.alias("gap")),
        )

    earliest = shift_timestamp("ts", -RECEIPT_TOLERANCE_BEFORE)
    latest = shift_timestamp("ts", RECEIPT_TOLERANCE_AFTER)
    is_matched = (F.col("earlier.ts") >= earliest) | (F.col("later.ts") <= latest)
    gap = F.col("nearest.gap")
    return (
        nearest_join(
            _read_payments(spark, data_dir),
            drop_nulls(_read_receipts(spark, data_dir), "tx_id"),
            ["tx_id"],
        )
        .filter(~F.coalesce(is_matched, F.lit(False)))
        .withColumn(
            "nearest", F.least(build_candidate("earlier"), build_candidate("later"))
        )
        .select(
            F.col("seq").alias("pay_seq"),
            "order_id",
            "tx_id",
            F.col("ts").alias("pay_ts"),
            F.when(gap < 0, "receipt_early")
            .when(gap > 0, "receipt_late")
            .otherwise("no_receipt")
            .alias("reason"),
            F.col("nearest.seq").alias("receipt_seq"),
            gap.alias("gap_seconds"),
        )
    )


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no payment within tolerance, each with the likely cause."""
    payments = _read_payments(spark, data_dir)
    normalized_id = F.translate(
        F.trim("tx_id"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("spelling")
    paid_ids = payments.select("tx_id").distinct()

    receipts = _with_first_match(
        _read_receipts(spark, data_dir),
        payments,
        RECEIPT_TOLERANCE_AFTER,
        RECEIPT_TOLERANCE_BEFORE,
    )
    unmatched = receipts.filter(F.col("match").isNull()).select(
        "seq", "tx_id", "pay_channel", "ts", normalized_id
    )
    unmatched = lookup_join(
        unmatched, paid_ids.withColumn("same_id", F.lit(True)), ["tx_id"], "left"
    )
    normalized_paid_ids = paid_ids.select(
        normalized_id, F.lit(True).alias("similar_id")
    ).distinct()
    reason = (
        F.when(F.col("tx_id").isNull() | (F.col("tx_id") == ""), "no_tx_id")
        .when(F.col("same_id"), "out_of_time")
        .when(F.col("similar_id"), "id_spelling")
        .otherwise("no_payment")
        .alias("reason")
    )
    return lookup_join(unmatched, normalized_paid_ids, ["spelling"], "left").select(
        F.col("seq").alias("receipt_seq"),
        "tx_id",
        "pay_channel",
        F.col("ts").alias("receipt_ts"),
        reason,
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by multiple transactions, and transactions linked to multiple orders."""
    pairs = (
        drop_nulls(_read_payments(spark, data_dir), "order_id")
        .groupBy("order_id", "tx_id")
        .agg(F.count("*").alias("payments"), F.min("ts").alias("first_ts"))
    )
    flagged = pairs
    for key, count_col in (
        ("order_id", "order_transactions"),
        ("tx_id", "transaction_orders"),
    ):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        flagged = lookup_join(flagged, duplicate_keys, [key], "left").fillna(
            {count_col: 1}
        )
    return flagged.filter(
        F.greatest("order_transactions", "transaction_orders") > 1
    ).select(
        "order_id",
        "tx_id",
        "order_transactions",
        "transaction_orders",
        "payments",
        "first_ts",
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's settlement status from its creation, payment and receipt events."""
    payments = drop_nulls(_read_payments(spark, data_dir), "order_id")
    receipts = drop_nulls(_read_receipts(spark, data_dir), "tx_id")
    confirmations = (
        drop_nulls(
            _with_first_match(
                payments, receipts, RECEIPT_TOLERANCE_BEFORE, RECEIPT_TOLERANCE_AFTER
            ),
            "match",
        )
        .groupBy("order_id", "tx_id")
        .agg(
            F.min(F.struct("match.ts", "match.seq", "match.pay_channel")).alias(
                "receipt"
            )
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("confirmed"),
            F.min("receipt")["pay_channel"].alias("pay_channel"),
        )
    )
    settlement = (
        F.when(F.col("pay_ts").isNull(), "unpaid")
        .when(F.col("confirmed") == 0, "unconfirmed")
        .when(F.col("create_ts").isNull(), "no_create")
        .when(is_paid_in_time(), "settled")
        .otherwise("paid_late")
    )
    orders = (
        read_milestones(spark, data_dir)
        .join(confirmations, "order_id", "left")
        .fillna({"confirmed": 0})
    )
    return orders.select(
        "order_id", settlement.alias("settlement"), "confirmed", "pay_channel"
    )


def pay_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly match rate and receipt lag per payment channel, to detect a stalled provider."""
    receipts = drop_nulls(_read_receipts(spark, data_dir), "pay_channel")
    return (
        _with_first_match(
            receipts,
            _read_payments(spark, data_dir),
            RECEIPT_TOLERANCE_AFTER,
            RECEIPT_TOLERANCE_BEFORE,
        )
        .groupBy(hour_end(), "pay_channel")
        .agg(
            F.count("*").alias("receipts"),
            F.count("match").alias("matched_receipts"),
            (F.count("match") / F.count("*")).alias("match_rate"),
            mean_seconds_between("match.ts", "ts").alias("mean_lag_seconds"),
        )
    )
