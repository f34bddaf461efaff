"""Login, click-fraud and order alerts as one labelled stream.

Each alert's ``subject_id`` identifies the affected account or order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import shift_timestamp
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.accounts.rules import (
    FAILURE_WINDOW,
    detect_consecutive_failures,
    filter_valid_logins,
)
from shopsignal.plans.marketing.click_cap import DAILY_CAP
from shopsignal.plans.marketing.click_streams import ClickCounter
from shopsignal.plans.payments.order_book import OrderStateStore
from shopsignal.plans.payments.orders import (
    PAYMENT_TIMEOUT,
    filter_create_and_pay_events,
    is_paid_in_time,
)
from shopsignal.sources.feeds import AD_CLICK, LOGIN, ORDER
from shopsignal.sources.tables import stream_table
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import route_late_events
from shopsignal.streaming.job import Job

ALERT_SCHEMA = "label string, seq bigint, subject_id bigint, alert_ts timestamp"


def _as_alerts(
    df: DataFrame, label: str, seq_col: str, subject_col: str, time_col: Column | str
) -> DataFrame:
    return df.select(F.lit(label), seq_col, subject_col, time_col).toDF(
        "label", "seq", "subject_id", "alert_ts"
    )


def run_alert_routing(
    job: Job, logins: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Emit ``login``, ``warning`` and ``timeout`` alerts from one query, routing each label to its own table.

    If the job stops between writes, the batch is replayed and only the missing outputs are written.
    """
    login_table = job.keyed_table("login", ALERT_SCHEMA, ["seq"], dated_by="alert_ts")
    warning_table = job.keyed_table("warning", ALERT_SCHEMA, ["seq"])
    timeout_table = job.keyed_table(
        "timeout", ALERT_SCHEMA, ["seq"], clustered_by="subject_id"
    )
    login_history = EventHistory(
        job, "logins", DependencyWindow(["subject_id"], back=FAILURE_WINDOW)
    )
    counter = ClickCounter(job, DAILY_CAP)
    order_store = OrderStateStore(job)

    def process_logins(events: DataFrame, batch_id: int) -> None:
        refresh = login_history.add(
            events.withColumn("subject_id", F.col("user_id")), batch_id
        )
        failure_pairs = detect_consecutive_failures(refresh.events)
        refresh.publish(
            login_table,
            _as_alerts(failure_pairs, "login", "seq", "user_id", "last_fail_ts"),
        )

    def process_clicks(events: DataFrame, batch_id: int) -> None:
        def build_alerts(ranked_clicks: DataFrame) -> DataFrame:
            return _as_alerts(
                DAILY_CAP.warnings_of(ranked_clicks), "warning", "seq", "user_id", "ts"
            )

        rank_changes = counter.update(events, batch_id)
        warning_table.revise(
            build_alerts(rank_changes.taken), build_alerts(rank_changes.given), batch_id
        )

    def process_orders(events: DataFrame, batch_id: int) -> None:
        resolved_orders = job.cached(
            order_store.update(events, batch_id).withColumnRenamed(
                "order_id", "subject_id"
            )
        )
        timed_out = drop_nulls(resolved_orders, "create_ts").filter(~is_paid_in_time())
        alerts = _as_alerts(
            timed_out,
            "timeout",
            "create_seq",
            "subject_id",
            shift_timestamp("create_ts", PAYMENT_TIMEOUT),
        )
        timeout_table.replace_ids(resolved_orders, alerts, batch_id)

    routes = {
        LOGIN: (
            process_logins,
            filter_valid_logins(logins).select("seq", "user_id", "event_type", "ts"),
        ),
        AD_CLICK: (
            process_clicks,
            drop_nulls(clicks, "ts").select("seq", "user_id", "ad_id", "ts"),
        ),
        ORDER: (
            process_orders,
            filter_create_and_pay_events(orders).select(
                "seq", "order_id", "event_type", "ts"
            ),
        ),
    }

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        batch = job.cached(batch)
        for feed, (handler, stream) in routes.items():
            handler(
                keep_events(batch, "feed", feed.name).select(stream.columns), batch_id
            )

    events = union_by_name(
        *(
            stream.withColumn("feed", F.lit(feed.name))
            for feed, (_, stream) in routes.items()
        )
    )
    job.process_and_close(events, route_late_events(job, list(routes)), route_batch)
    return union_by_name(login_table.read(), warning_table.read(), timeout_table.read())


def stream_alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run alert routing on the login, ad click and order logs, and return all alerts from the output tables."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("login_log", "ad_click_log", "order_log")
    )
    return run_alert_routing(Job.in_shared_folder(spark, "alert_routing"), *streams)
