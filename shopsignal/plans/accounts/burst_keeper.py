"""Incremental updates of burst alerts as logins arrive.

A late login can shift an account's later bursts but not earlier ones. Each batch therefore sets a cutoff per account
and day, two seconds before the earliest new login. Bursts that start before the cutoff are kept and the rest of the
day is recomputed. Recomputation extends into the next day only if the account has a failure just before midnight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import (
    DAY,
    micros,
    period_boundary,
    period_number,
    shift_timestamp,
)
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.plans.accounts.rules import (
    FAILURE_WINDOW,
    burst_alerts,
    is_failed_login,
)
from shopsignal.storage import materialize
from shopsignal.streaming.job import Job
from shopsignal.streaming.ranges import Ranges
from shopsignal.streaming.tables import KeyedTable, filter_by_keys

LOGIN_SCHEMA = "seq bigint, user_id bigint, event_type string, ts timestamp"
BURST_SCHEMA = "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, failures bigint, msg string"
_ACCOUNT_DAY_KEYS = ["user_id", "day"]


def _explode_days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    return F.explode(
        F.sequence(period_number(start_ts, DAY), period_number(end_ts, DAY))
    ).alias("day")


def _day_end() -> Column:
    return period_boundary(F.col("day") + 1, DAY)


def _get_earliest_cutoffs(cutoffs: DataFrame) -> DataFrame:
    return cutoffs.groupBy(_ACCOUNT_DAY_KEYS).agg(F.min("cut").alias("cut"))


def _with_recompute_flag(df: DataFrame, ts_col: str, cutoffs: DataFrame) -> DataFrame:
    """Add ``is_redone``: whether the row's account and day have a cutoff at or before ``ts_col``."""
    joined = lookup_join(
        df.withColumn("day", period_number(ts_col, DAY)),
        cutoffs,
        _ACCOUNT_DAY_KEYS,
        "left",
    )
    return joined.withColumn(
        "is_redone", F.coalesce(F.col(ts_col) >= F.col("cut"), F.lit(False))
    )


def _filter_rows_to_recompute(
    df: DataFrame, ts_col: str, cutoffs: DataFrame
) -> DataFrame:
    return _with_recompute_flag(df, ts_col, cutoffs).filter("is_redone")


class BurstAlertUpdater:
    """Maintains a job's ``alerts`` table for bursts of at least ``min_failures`` failed logins."""

    def __init__(self, job: Job, min_failures: int):
        def create_burst_table(name: str) -> KeyedTable:
            return job.keyed_table(
                name,
                BURST_SCHEMA,
                ["user_id", "first_fail_ts"],
                dated_by="first_fail_ts",
            )

        self.alerts = create_burst_table("alerts")
        self._job = job
        self._logins = job.log_table("history/logins", LOGIN_SCHEMA, dated_by="ts")
        self._tables_by_least_failures = {min_failures: self.alerts}
        if min_failures > 2:
            # A burst of two determines where the next burst can start, even if it is below the alert threshold.
            self._tables_by_least_failures[2] = create_burst_table("history/bursts")
        self._bursts = self._tables_by_least_failures[min(min_failures, 2)]

    def update(self, batch: DataFrame, batch_id: int) -> None:
        new_logins = self._logins.stored(batch, batch_id)
        if self._logins.is_new(batch_id):
            for min_failures, table in self._tables_by_least_failures.items():
                table.append(burst_alerts(new_logins, min_failures), batch_id)
            return

        cutoffs = self._cuts(new_logins, batch_id)
        time_ranges = Ranges.of_times(cutoffs, "cut", _day_end()).widened(0, -1)
        logins = self._job.cached(self._logins_after(cutoffs, time_ranges, batch_id))
        for min_failures, table in self._tables_by_least_failures.items():
            stale_bursts = table.during(
                time_ranges,
                batch_id,
                lambda df: _filter_rows_to_recompute(df, "first_fail_ts", cutoffs),
            )
            table.revise(stale_bursts, burst_alerts(logins, min_failures), batch_id)

    def _cuts(self, new_logins: DataFrame, batch_id: int) -> DataFrame:
        """Return the cutoff (``cut``) for each ``user_id`` and ``day`` that needs recomputing."""
        cutoff = shift_timestamp("ts", -FAILURE_WINDOW)
        cutoffs = self._job.cached(
            _get_earliest_cutoffs(
                new_logins.select(
                    "user_id", _explode_days_between(cutoff, "ts"), cutoff.alias("cut")
                )
            )
        )
        frontier = cutoffs
        last_window_start = shift_timestamp(_day_end(), -FAILURE_WINDOW)
        while True:
            day_end_ranges = Ranges.of_times(
                frontier, last_window_start, _day_end()
            ).widened(0, -1)
            failures = _filter_rows_to_recompute(
                self._logins.during(day_end_ranges, batch_id + 1).filter(
                    is_failed_login()
                ),
                "ts",
                frontier,
            )
            failures = failures.filter(F.col("ts") >= last_window_start)
            next_day_cutoffs = failures.select(
                "user_id", (F.col("day") + 1).alias("day"), _day_end().alias("cut")
            )
            full_day_cutoffs = cutoffs.filter(
                F.col("cut") <= period_boundary(F.col("day"), DAY)
            )
            frontier = next_day_cutoffs.distinct().join(
                full_day_cutoffs, _ACCOUNT_DAY_KEYS, "left_anti"
            )
            if frontier.isEmpty():
                return cutoffs
            frontier = materialize(frontier)
            cutoffs = _get_earliest_cutoffs(union_by_name(cutoffs, frontier))

    def _logins_after(
        self, cutoffs: DataFrame, time_ranges: Ranges, batch_id: int
    ) -> DataFrame:
        """Return logins at or after the cutoffs, excluding those consumed by a burst that started before a cutoff."""
        nearby_bursts = self._bursts.during(
            time_ranges.widened(micros(FAILURE_WINDOW), 0),
            batch_id,
            filter_by_keys(cutoffs, "user_id"),
        )
        unaffected_bursts = _with_recompute_flag(
            nearby_bursts, "first_fail_ts", cutoffs
        ).filter(~F.col("is_redone"))
        burst_ends = (
            unaffected_bursts.select(
                "user_id",
                "last_fail_ts",
                _explode_days_between("first_fail_ts", "last_fail_ts"),
            )
            .groupBy(_ACCOUNT_DAY_KEYS)
            .agg(F.max("last_fail_ts").alias("taken_until"))
        )
        logins = _filter_rows_to_recompute(
            self._logins.during(time_ranges, batch_id + 1),
            "ts",
            cutoffs.join(burst_ends, _ACCOUNT_DAY_KEYS, "left"),
        )
        return logins.filter(
            F.col("taken_until").isNull() | (F.col("ts") > F.col("taken_until"))
        )
