"""Attack detection rules for a batch of logins. Any event type other than ``fail`` counts as a success."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import MINUTE, SECOND, shift_timestamp
from shopsignal.operators.bursts import detect_failure_bursts, find_failure_runs
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.operators.lanes import LANE, estimate_lane_count
from shopsignal.operators.sequences import EVENT_ORDER, match_next
from shopsignal.operators.windows import (
    RANGE_ENDS,
    presence_ranges,
    sliding_windows,
    sum_ranges,
)

FAILURE_WINDOW = 2 * SECOND
# Downstream consumers depend on the exact text of these alert messages.
PAIR_MESSAGE = "login fail 2 times in {seconds:g}s."
BURST_MESSAGE = "login fail in {seconds:g}s for%dtimes."

TAKEOVER_MIN_FAILURES = 3
TAKEOVER_WINDOW = MINUTE
SPRAYING_WINDOWS = sliding_windows(10 * MINUTE, MINUTE)
SPRAYING_MIN_ACCOUNTS = 10


def is_failed_login() -> Column:
    return F.col("event_type") == "fail"


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    return drop_nulls(logins, "user_id", "event_type", "ts")


def detect_consecutive_failures(
    logins: DataFrame,
    order_by: Sequence[str] = EVENT_ORDER,
    within: timedelta = FAILURE_WINDOW,
) -> DataFrame:
    """Return an alert for each failure that directly follows another on its account, less than ``within`` later."""
    return match_next(
        logins, ["user_id"], is_failed_login(), is_failed_login(), within, order_by
    ).select(
        "seq",
        "user_id",
        F.col("first_ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        F.lit(PAIR_MESSAGE.format(seconds=within.total_seconds())).alias("msg"),
    )


def burst_alerts(
    logins: DataFrame, min_failures: int = 2, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Return an alert for each burst of at least ``min_failures`` failures on an account in a ``within`` interval."""
    message = F.format_string(
        BURST_MESSAGE.format(seconds=within.total_seconds()), "failures"
    )
    return detect_failure_bursts(
        logins, "user_id", is_failed_login(), min_failures, within
    ).withColumn("msg", message)


def detect_account_takeovers(logins: DataFrame) -> DataFrame:
    """Return each successful login that ends a run of failures, three or more of them in the preceding minute.

    ``new_address`` indicates whether it is the account's first successful login from that IP.
    """
    is_recent = F.col("ts") > shift_timestamp("success.ts", -TAKEOVER_WINDOW)
    runs = (
        drop_nulls(find_failure_runs(logins, "user_id", is_failed_login()), "success")
        .groupBy("success")
        .agg(
            F.count("*").alias("failures"),
            F.min("ts").alias("first_fail_ts"),
            F.count_if(is_recent).alias("recent"),
        )
        .filter(F.col("recent") >= TAKEOVER_MIN_FAILURES)
        .select(
            "success.seq",
            "success.user_id",
            "success.ip",
            "success.ts",
            "failures",
            "first_fail_ts",
        )
    )
    first_successes = (
        logins.filter(~is_failed_login())
        .groupBy("user_id", "ip")
        .agg(F.min(F.struct("ts", "seq")).alias("first_use"))
    )
    alerts = lookup_join(runs, first_successes, ["user_id", "ip"], "left")
    return alerts.select(
        *runs.columns, (F.col("first_use.seq") == F.col("seq")).alias("new_address")
    )


def detect_password_spraying(
    attempts: DataFrame, min_accounts: int = SPRAYING_MIN_ACCOUNTS
) -> DataFrame:
    """Return the windows in which an IP has failed logins on at least ``min_accounts`` distinct accounts.

    ``attempts`` has ``ip``, ``user_id``, ``ts`` and a pre-aggregated ``failures`` count.
    """
    num_lanes = estimate_lane_count(attempts, 2 * RANGE_ENDS)
    account_ranges = presence_ranges(
        attempts, ["ip", "user_id"], SPRAYING_WINDOWS, num_lanes
    ).withColumn("accounts", F.lit(1))
    ranges = union_by_name(account_ranges.drop(LANE), SPRAYING_WINDOWS.ranges(attempts))
    spans = sum_ranges(ranges, ["ip"], ["accounts", "failures"], num_lanes)
    return SPRAYING_WINDOWS.expand(spans.filter(F.col("accounts") >= min_accounts))
