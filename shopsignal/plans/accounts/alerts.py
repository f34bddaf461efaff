"""Streaming jobs that alert on account attacks. Each writes the ``alerts`` table unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, SECOND, period_start
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import lookup_join, union_by_name, trailing_count_join
from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.plans.accounts.burst_keeper import LOGIN_SCHEMA, BurstAlertUpdater
from shopsignal.plans.accounts.rules import (
    FAILURE_WINDOW,
    SPRAYING_MIN_ACCOUNTS,
    SPRAYING_WINDOWS,
    TAKEOVER_WINDOW,
    detect_consecutive_failures,
    is_failed_login,
    detect_password_spraying,
    detect_account_takeovers,
    filter_valid_logins,
)
from shopsignal.plans.behavior import BUY
from shopsignal.sources.feeds import LOGIN
from shopsignal.sources.lines import stream_feed
from shopsignal.sources.tables import SCHEMAS, stream_table
from shopsignal.streaming.clock import EventClock
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import (
    enforce_arrival_order,
    route_late_events,
    well_formed,
)
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import filter_by_keys, filter_by_clustered_ids

WATERMARK_DELAY = 3 * SECOND
HOLD_AFTER_ALERT = DAY

PAIR_SCHEMA = "seq bigint, user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, msg string"
SPRAYING_SCHEMA = "window_end timestamp, ip string, accounts bigint, failures bigint"
TAKEOVER_SCHEMA = (
    "seq bigint, user_id bigint, ip string, ts timestamp, failures bigint, first_fail_ts timestamp, "
    "new_address boolean"
)
HELD_PURCHASE_SCHEMA = "buy_seq bigint, user_id bigint, item_id bigint, buy_ts timestamp, alerts bigint, last_alert_ts timestamp"


def run_login_burst_alerts(
    job: Job, lines: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Alert once per burst of at least ``min_failures`` failed logins on an account within two seconds.

    A successful login within those two seconds cancels the burst, even if it arrives late.
    """
    updater = BurstAlertUpdater(job, min_failures)
    job.process(
        LOGIN.inspect(lines),
        well_formed(job, LOGIN),
        route_late_events(job),
        updater.update,
    )
    return updater.alerts.read()


def login_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of two or more failures in the raw login feed."""
    job = Job.in_shared_folder(spark, "login_burst_alerts")
    return run_login_burst_alerts(job, stream_feed(spark, data_dir, LOGIN))


def run_login_pair_alerts(job: Job, lines: DataFrame) -> DataFrame:
    """Alert when an account's failed login arrives directly after another, less than two seconds later.

    Matching uses arrival order, so an alert is written in its own batch and never revised, and an older failure
    that arrives after a newer one always alerts. The only state kept between batches is each account's last
    login, if it failed.
    """
    alerts = job.log_table("alerts", PAIR_SCHEMA)
    last_failures = job.keyed_table("history/last_failures", LOGIN_SCHEMA, ["user_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = last_failures.read(
            before=batch_id, part=filter_by_keys(batch, "user_id")
        )
        logins = job.cached(
            union_by_name(
                state.withColumn("carried", F.lit(True)),
                batch.select(last_failures.columns),
            )
        )
        last_logins = logins.groupBy("user_id").agg(
            *(
                F.max_by(name, "seq").alias(name)
                for name in ("seq", "event_type", "ts")
            ),
            F.max("carried").alias("carried"),
        )
        changes = last_logins.filter(is_failed_login() | F.col("carried")).withColumn(
            "retracted", ~is_failed_login()
        )
        job.meanwhile(last_failures.append, changes, batch_id)
        alerts.append(detect_consecutive_failures(logins, ARRIVAL_ORDER), batch_id)

    job.process(
        LOGIN.inspect(lines),
        well_formed(job, LOGIN),
        enforce_arrival_order(job),
        route_late_events(job),
        process_batch,
    )
    return alerts.read()


def login_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of consecutive failures, by arrival order, in the raw login feed."""
    job = Job.in_shared_folder(spark, "login_pair_alerts")
    return run_login_pair_alerts(job, stream_feed(spark, data_dir, LOGIN))


def run_login_pattern_alerts(job: Job, lines: DataFrame) -> DataFrame:
    """Alert on two consecutive failed logins on an account within two seconds of event time.

    Logins that arrive three or more seconds behind the latest event time are dropped.
    """
    alerts = job.keyed_table("alerts", PAIR_SCHEMA, ["seq"], dated_by="last_fail_ts")
    clock = EventClock(job)
    history = EventHistory(
        job, "logins", DependencyWindow(["user_id"], back=FAILURE_WINDOW)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        logins = batch.select("seq", "user_id", "event_type", "ts")
        watermarked = clock.advance(logins, batch_id).stamp(logins, WATERMARK_DELAY)
        on_time_logins = watermarked.filter(
            F.col("watermark_ts").isNull() | (F.col("ts") > F.col("watermark_ts"))
        )
        refresh = history.add(on_time_logins.select(logins.columns), batch_id)
        refresh.publish(alerts, detect_consecutive_failures(refresh.events))

    job.process(
        LOGIN.inspect(lines),
        well_formed(job, LOGIN),
        enforce_arrival_order(job),
        process_batch,
    )
    return alerts.read()


def login_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of consecutive failures, by event time, in the raw login feed."""
    job = Job.in_shared_folder(spark, "login_pattern_alerts")
    return run_login_pattern_alerts(job, stream_feed(spark, data_dir, LOGIN))


def run_password_spraying(
    job: Job, logins: DataFrame, min_accounts: int = SPRAYING_MIN_ACCOUNTS
) -> DataFrame:
    """Flag IPs with failures on at least ``min_accounts`` accounts in ten minutes, which per-account alerts miss."""
    alerts = job.keyed_table(
        "alerts", SPRAYING_SCHEMA, ["window_end", "ip"], dated_by="window_end"
    )
    history = EventHistory(
        job, "attempts", DependencyWindow(["ip"], back=SPRAYING_WINDOWS.size)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slide_start = period_start("ts", SPRAYING_WINDOWS.slide).alias("ts")
        refresh = history.add(
            batch.groupBy(slide_start, "ip", "user_id").agg(
                F.count("*").alias("failures")
            ),
            batch_id,
        )
        refresh.publish(alerts, detect_password_spraying(refresh.events, min_accounts))

    job.process(
        drop_nulls(logins.filter(is_failed_login()), "user_id", "ip", "ts"),
        route_late_events(job),
        process_batch,
    )
    return alerts.read()


def stream_password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs in the login log with failures on ten or more accounts within ten minutes."""
    job = Job.in_shared_folder(spark, "password_spraying")
    return run_password_spraying(job, stream_table(spark, data_dir, "login_log"))


def run_account_takeovers(job: Job, logins: DataFrame) -> DataFrame:
    """Alert when a successful login directly follows three or more rapid failures, and flag whether its IP is new.

    Only the preceding minute determines whether an alert fires, but its details can depend on any earlier login.
    The full history is therefore read only for the few accounts with an alert at or after one of their new logins.
    """
    alerts = job.keyed_table("alerts", TAKEOVER_SCHEMA, ["seq"], clustered_by="user_id")
    history_by_time = EventHistory(
        job, "logins", DependencyWindow(["user_id"], back=TAKEOVER_WINDOW)
    )
    history_by_account = job.log_table(
        "history/logins_by_account", SCHEMAS["login_log"], clustered_by="user_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        refresh = history_by_time.add(batch, batch_id)
        history_by_account.append(refresh.fresh, batch_id)
        if refresh.affected is None:
            alerts.append(detect_account_takeovers(refresh.events), batch_id)
            return
        detected_alerts = refresh.affected.select(
            detect_account_takeovers(refresh.events), "ts"
        )
        earliest_new = refresh.fresh.groupBy("user_id").agg(F.min("ts").alias("since"))
        stale_alerts = lookup_join(
            alerts.read(before=batch_id), earliest_new, ["user_id"]
        ).filter(F.col("ts") >= F.col("since"))
        affected_users = job.cached(
            union_by_name(detected_alerts, stale_alerts).select("user_id")
        )
        user_logins = job.cached(
            history_by_account.read(
                before=batch_id + 1,
                part=filter_by_clustered_ids(affected_users, "user_id"),
            )
        )
        alerts.replace_ids(
            affected_users, detect_account_takeovers(user_logins), batch_id
        )

    job.process(filter_valid_logins(logins), route_late_events(job), process_batch)
    return alerts.read()


def stream_account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely account takeovers in the login log."""
    job = Job.in_shared_folder(spark, "account_takeovers")
    return run_account_takeovers(job, stream_table(spark, data_dir, "login_log"))


def run_buys_after_alert(job: Job, logins: DataFrame, events: DataFrame) -> DataFrame:
    """Put purchases on hold if made within 24 hours after a login alert on the account. Writes ``held_purchases``.

    Either stream may run ahead of the other: a late login can hold or release purchases already processed.
    """
    held_purchases = job.keyed_table(
        "held_purchases", HELD_PURCHASE_SCHEMA, ["buy_seq"], dated_by="buy_ts"
    )
    history = EventHistory(
        job, "logins", DependencyWindow(["user_id"], back=FAILURE_WINDOW)
    )
    alerts = job.keyed_table(
        "history/alerts",
        "seq bigint, user_id bigint, ts timestamp",
        ["seq"],
        dated_by="ts",
    )
    purchases = job.log_table(
        "history/buys",
        "seq bigint, user_id bigint, item_id bigint, ts timestamp",
        dated_by="ts",
    )
    purchase_events = drop_nulls(
        keep_events(events, "behavior", BUY), "user_id", "ts"
    ).select(purchases.columns)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = job.cached(batch)
        refresh = history.add(filter_valid_logins(batch).drop("item_id"), batch_id)
        days = refresh.publish(
            alerts,
            detect_consecutive_failures(refresh.events).withColumnRenamed(
                "last_fail_ts", "ts"
            ),
        )
        new_purchases = purchases.stored(
            batch.filter(F.col("event_type").isNull()), batch_id
        )
        changes = union_by_name(new_purchases, alerts.written_by(batch_id, days))
        affected_scope, input_scope = DependencyWindow(
            ["user_id"], back=HOLD_AFTER_ALERT
        ).around(changes, "ts")
        flagged = trailing_count_join(
            job.cached(affected_scope.read(purchases, batch_id + 1)),
            job.cached(input_scope.read(alerts, batch_id + 1)),
            ["user_id"],
            HOLD_AFTER_ALERT,
        )
        renames = {
            "seq": "buy_seq",
            "ts": "buy_ts",
            "matches": "alerts",
            "last_match_ts": "last_alert_ts",
        }
        held_purchases.revise(
            affected_scope.read(held_purchases, batch_id),
            flagged.withColumnsRenamed(renames),
            batch_id,
        )

    job.process(
        union_by_name(filter_valid_logins(logins).drop("ip"), purchase_events),
        route_late_events(job),
        process_batch,
    )
    return held_purchases.read()


def stream_buys_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases in the behavior log made shortly after a login alert on the same account."""
    job = Job.in_shared_folder(spark, "buys_after_alert")
    logins = stream_table(spark, data_dir, "login_log")
    return run_buys_after_alert(
        job, logins, stream_table(spark, data_dir, "behavior_log")
    )
