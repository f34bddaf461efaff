"""Preprocessing steps applied to each micro-batch. Rejected rows are written to side outputs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import micros
from shopsignal.sources.feeds import Feed
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.job import Job, Step
from shopsignal.streaming.tables import LogTable, get_schema_ddl

# A line's source position: its arrival sequence number and, for messages, its topic partition and offset.
POSITION_COLUMNS = ("seq", "topic_partition", "message_offset")


class ArrivalOrderError(ValueError):
    """Raised when a job that depends on arrival order receives input that is out of order or has no total order."""


def get_quarantine_table(job: Job, feed: Feed, parsed_df: DataFrame) -> LogTable:
    position_cols = (name for name in POSITION_COLUMNS if name in parsed_df.columns)
    return job.log_table(
        f"quarantine/{feed.name}",
        get_schema_ddl(parsed_df.select(*position_cols, "line", "error")),
    )


def well_formed(job: Job, *feeds: Feed) -> Step:
    """Return a step that keeps the valid records parsed by ``feeds`` and writes the rest to ``quarantine/<feed>``.

    The batch is cached, so each line is read and parsed only once, however often later steps use it.
    """

    def quarantine_batch(parsed_df: DataFrame, batch_id: int) -> DataFrame:
        job.cached(parsed_df).count()
        for feed in feeds:
            malformed_df = parsed_df.filter(
                F.col("error").isNotNull() & (F.col("feed") == feed.name)
            )
            job.meanwhile(
                get_quarantine_table(job, feed, parsed_df).append,
                malformed_df,
                batch_id,
            )
        return parsed_df.filter(F.col("error").isNull()).drop("line", "error")

    return quarantine_batch


def get_allowed_lateness(
    job: Job, default: timedelta | None = None
) -> timedelta | None:
    return default if job.max_lateness is None else job.max_lateness


def route_late_events(
    job: Job, feeds: Sequence[Feed] = (), default: timedelta | None = None
) -> Step:
    """Return a step that routes events to ``too_late`` if they lag the slowest feed beyond the allowed lateness."""
    lateness = get_allowed_lateness(job, default)
    if lateness is None:
        return lambda events, _: events
    clock = EventClock(job, feeds, "lateness_clock")

    def route_batch(events: DataFrame, batch_id: int) -> DataFrame:
        events = job.cached(events)
        is_late = F.unix_micros("ts") < clock.advance(
            drop_future_events(events), batch_id
        ).before - micros(lateness)
        job.meanwhile(
            job.log_table("too_late", get_schema_ddl(events)).append,
            events.filter(is_late),
            batch_id,
        )
        return events.filter(~is_late)

    return route_batch


def enforce_arrival_order(job: Job) -> Step:
    """Return a pass-through step that fails if ``seq`` decreases across batches or the topic partition differs."""
    state_store = job.register("arrivals")

    def validate_order(records: DataFrame, batch_id: int) -> DataFrame:
        partition = (
            F.col("topic_partition")
            if "topic_partition" in records.columns
            else F.lit(0)
        )
        state = state_store.after(batch_id - 1)
        for partition_id, min_seq, max_seq in (
            records.groupBy(partition.alias("n"))
            .agg(F.min("seq"), F.max("seq"))
            .take(2)
        ):
            if state and partition_id != state["partition"]:
                raise ArrivalOrderError(
                    "this job goes by arrival order, which a topic with several partitions lacks"
                )
            if state and min_seq < state["seq"]:
                raise ArrivalOrderError(
                    f"this job goes by arrival order, but seq {min_seq} came after {state['seq']}"
                )
            state = {"partition": partition_id, "seq": max_seq}
        state_store.save(state, batch_id)
        return records

    return validate_order
