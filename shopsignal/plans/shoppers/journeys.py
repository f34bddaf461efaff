"""Sessionization, cart abandonment, purchase funnels and co-purchase analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, MINUTE, micros, shift_timestamp
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.funnels import moment, join_next_step
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.pairs import find_cooccurring_pairs
from shopsignal.operators.sequences import match_timeouts
from shopsignal.operators.sessions import merge_sessions, build_partial_sessions
from shopsignal.plans.behavior import BUY, CART, FAVOURITE, VIEW, has_behavior
from shopsignal.sources.tables import read_table, stream_table
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import route_late_events
from shopsignal.streaming.job import Job
from shopsignal.streaming.ranges import Ranges
from shopsignal.streaming.tables import filter_by_keys

SESSION_GAP = 30 * MINUTE
LONG_SESSION_THRESHOLD = 12 * HOUR
SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, events bigint, views bigint, buys bigint"
CART_TIMEOUT = 15 * MINUTE
CART_SCHEMA = "seq bigint, user_id bigint, item_id bigint, cart_ts timestamp, deadline_ts timestamp"


def run_user_sessions(job: Job, events: DataFrame) -> DataFrame:
    """Sessionize a behavior stream per user, splitting on more than 30 minutes of inactivity. Writes ``sessions``.

    The output table doubles as state: each batch is merged with nearby stored sessions, so a late event can
    extend a session or merge two. Sessions are looked up by end time, and the few longer than twelve hours
    are also stored in a separate table, which bounds each batch's lookahead.
    """
    keys = ["user_id", "session_start"]
    sessions = job.keyed_table("sessions", SESSION_SCHEMA, keys, dated_by="session_end")
    long_sessions = job.keyed_table("history/long_sessions", SESSION_SCHEMA, keys)
    is_long = F.col("session_end") > shift_timestamp(
        "session_start", LONG_SESSION_THRESHOLD
    )
    measures = {
        "events": F.count("*"),
        "views": F.count_if(has_behavior(VIEW)),
        "buys": F.count_if(has_behavior(BUY)),
    }

    def read_nearby_sessions(partial_sessions: DataFrame, batch_id: int) -> DataFrame:
        if sessions.is_new(batch_id):
            return sessions.read([])
        time_ranges = Ranges.of_times(partial_sessions, "session_start", "session_end")
        user_filter = filter_by_keys(partial_sessions, "user_id")
        end_ranges = time_ranges.widened(
            micros(SESSION_GAP), micros(SESSION_GAP + LONG_SESSION_THRESHOLD)
        )
        short_sessions = sessions.during(end_ranges, batch_id, user_filter).filter(
            ~is_long
        )
        return job.cached(
            short_sessions.union(long_sessions.read(before=batch_id, part=user_filter))
        )

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = job.cached(
            build_partial_sessions(batch, "user_id", SESSION_GAP, measures)
        )
        nearby_sessions = read_nearby_sessions(partial_sessions, batch_id)
        merged = job.cached(
            merge_sessions(
                union_by_name(nearby_sessions, partial_sessions),
                "user_id",
                SESSION_GAP,
                dict.fromkeys(measures, F.sum),
            )
        )
        job.meanwhile(
            long_sessions.revise,
            nearby_sessions.filter(is_long),
            merged.filter(is_long),
            batch_id,
        )
        sessions.revise(nearby_sessions, merged, batch_id)

    job.process(
        drop_nulls(events, "user_id", "ts").select("seq", "user_id", "behavior", "ts"),
        route_late_events(job),
        update_sessions,
    )
    return sessions.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return the user sessions."""
    job = Job.in_shared_folder(spark, "user_sessions")
    return run_user_sessions(job, stream_table(spark, data_dir, "behavior_log"))


def run_abandoned_carts(job: Job, events: DataFrame) -> DataFrame:
    """Report each item added to a cart and not bought within 15 minutes. Writes ``abandoned_carts``."""
    carts = job.keyed_table("abandoned_carts", CART_SCHEMA, ["seq"], dated_by="cart_ts")
    keys = ["user_id", "item_id"]
    clock = EventClock(job)
    history = EventHistory(
        job,
        "carts_and_buys",
        DependencyWindow(keys, ahead=CART_TIMEOUT),
        waits=[CART_TIMEOUT],
    )

    def publish_abandoned_carts(batch: DataFrame, batch_id: int) -> None:
        progress = clock.advance(drop_future_events(job.cached(batch)), batch_id)
        refresh = history.add(batch, batch_id, progress)
        timeouts = match_timeouts(
            refresh.events, keys, has_behavior(CART), has_behavior(BUY), CART_TIMEOUT
        )
        refresh.publish(
            carts,
            timeouts.filter(progress.has_passed("deadline_ts")).withColumnRenamed(
                "ts", "cart_ts"
            ),
        )

    job.process_and_close(
        drop_nulls(events.filter(has_behavior(CART, BUY)), *keys, "ts").drop(
            "category_id"
        ),
        route_late_events(job),
        publish_abandoned_carts,
    )
    return carts.read()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return the abandoned carts."""
    job = Job.in_shared_folder(spark, "abandoned_carts")
    return run_abandoned_carts(job, stream_table(spark, data_dir, "behavior_log"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, save and purchase funnel per category, including purchases that skip the save step."""
    behavior_log = read_table(spark, data_dir, "behavior_log")
    events = drop_nulls(behavior_log, *behavior_log.columns)
    keys = ["user_id", "item_id", "category_id"]
    viewed = (
        events.filter(has_behavior(VIEW, BUY))
        .groupBy(keys)
        .agg(
            F.min(moment(has_behavior(VIEW))).alias("first_view"),
            F.max(moment(has_behavior(BUY))).alias("last_buy"),
        )
    )
    viewed = drop_nulls(viewed, "first_view")
    saved = join_next_step(
        viewed,
        events,
        keys,
        has_behavior(CART, FAVOURITE),
        after="first_view",
        name="first_save",
    )

    is_view = F.col("first_save").isNull()
    last_buy = F.col("last_buy")
    bought_after_view = F.count_if(is_view & (last_buy > F.col("first_view")))
    bought_after_save = F.count_if(last_buy > F.col("first_save"))
    return (
        union_by_name(viewed, saved)
        .groupBy("category_id")
        .agg(
            F.count_if(is_view).alias("viewed"),
            F.count("first_save").alias("saved"),
            bought_after_save.alias("bought"),
            (bought_after_view - bought_after_save).alias("bought_directly"),
            (bought_after_view / F.count_if(is_view)).alias("conversion"),
        )
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with at least two buyers in common, and their ``lift`` over independent purchases."""
    buys = drop_nulls(
        keep_events(read_table(spark, data_dir, "behavior_log"), "behavior", BUY),
        "user_id",
        "item_id",
    )
    pairs = find_cooccurring_pairs(
        buys.select(
            F.col("user_id").alias("owner"), F.col("item_id").alias("item")
        ).distinct()
    )
    pairs = pairs.withColumnsRenamed(
        {"shared": "shared_buyers", "owners_a": "buyers_a", "owners_b": "buyers_b"}
    )
    total_buyers = buys.agg(F.count_distinct("user_id")).scalar()
    shared_buyers, buyers_a, buyers_b = (
        F.col(name).cast("double") for name in ("shared_buyers", "buyers_a", "buyers_b")
    )
    return pairs.withColumn(
        "lift", shared_buyers * total_buyers / (buyers_a * buyers_b)
    )
