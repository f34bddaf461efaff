"""Detect runs of consecutive failures and failure bursts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, SECOND, floor_div, micros
from shopsignal.operators.ordering import Timeline, nearest

_BLOCK_DURATION = HOUR
_MIN_TIME_SENTINEL = -(2**62)
_FOLD_CHUNK_SIZE = 32


def find_failure_runs(events: DataFrame, key: str, is_failure: Column) -> DataFrame:
    """Return the failures with a ``success`` struct holding the key's next non-failure event, or null if none exists.

    Failures with the same ``success`` form one consecutive run.
    """
    next_success = nearest(F.when(~is_failure, F.struct(*events.columns)))
    return (
        Timeline(events, [key]).after(events, success=next_success).filter(is_failure)
    )


def detect_failure_bursts(
    events: DataFrame,
    key: str,
    is_failure: Column,
    min_count: int = 2,
    span: timedelta = 2 * SECOND,
) -> DataFrame:
    """Return bursts of at least ``min_count`` failures as ``key``, ``first_fail_ts``, ``last_fail_ts``, ``failures``.

    A failure starts a new burst unless one is already open. The burst covers the key's events up to and including
    ``span`` after its start, and is discarded if any of them is not a failure. Bursts never overlap.
    """
    runs = find_failure_runs(
        events.select(key, "ts", "seq", is_failure.alias("failed")),
        key,
        F.col("failed"),
    )
    failure_counts = runs.groupBy(key, "success", F.unix_micros("ts").alias("at")).agg(
        F.count("*").alias("failures")
    )
    bursts = (
        _with_burst_start(failure_counts, [key, "success"], micros(span))
        .groupBy(key, "success", "start")
        .agg(F.max("at").alias("last"), F.sum("failures").alias("failures"))
    )
    is_uninterrupted = F.col("success").isNull() | (
        F.unix_micros("success.ts") > F.col("start") + micros(span)
    )
    return bursts.filter(is_uninterrupted & (F.col("failures") >= min_count)).select(
        key,
        F.timestamp_micros("start").alias("first_fail_ts"),
        F.timestamp_micros("last").alias("last_fail_ts"),
        "failures",
    )


def _exclusive_scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator state before each element of ``values``.

    Appending to an array copies it, so the scan runs first across small chunks and then within each chunk.
    """

    def scan(
        items: Column,
        initial_state: Column,
        advance: Callable[[Column, Column], Column],
    ) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            return F.concat(states, F.array(advance(F.element_at(states, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(initial_state), append_state), 1, F.size(items)
        )

    def get_chunk(start: Column) -> Column:
        return F.transform(
            F.sequence(start, F.least(start + _FOLD_CHUNK_SIZE, F.size(values)) - 1),
            lambda i: values[i],
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.size(values) - 1, F.lit(_FOLD_CHUNK_SIZE)), get_chunk
    )
    entry_states = scan(
        chunks, initial, lambda state, items: F.aggregate(items, state, step)
    )
    return F.flatten(
        F.zip_with(chunks, entry_states, lambda items, state: scan(items, state, step))
    )


def _with_burst_start(
    failure_counts: DataFrame, run_keys: list[str], span: int
) -> DataFrame:
    """Add the burst ``start`` to each distinct timestamp in a run.

    A burst's start depends on all earlier bursts, and an attack can last for days, so each run is split into time
    blocks (at most 3,600 timestamps each at one-second resolution). A block has only a few possible entry states
    and independently computes the start of its last burst for each of them. Only these small summaries are
    collected per run, and a single scan over them resolves each block's actual entry state.
    """

    def advance(start: Column, ts: Column) -> Column:
        return F.when(ts > start + span, ts).otherwise(start)

    def advance_block(start: Column, block: Column) -> Column:
        candidates = F.filter(
            block["exits"], lambda exit_state: exit_state["opener"] > start + span
        )
        return F.coalesce(F.get(candidates, 0)["last_start"], start)

    times = F.col("times")
    block_start = F.col("block") * micros(_BLOCK_DURATION)
    blocks = (
        failure_counts.groupBy(
            *run_keys, floor_div(F.col("at"), micros(_BLOCK_DURATION)).alias("block")
        )
        .agg(F.sort_array(F.collect_list(F.struct("at", "failures"))).alias("instants"))
        .withColumns(
            {
                "place": F.struct(*run_keys, "block"),
                "times": F.transform("instants", lambda x: x["at"]),
            }
        )
    )
    max_carryover_count = F.size(F.filter(times, lambda ts: ts < block_start + span))
    exit_states = F.transform(
        F.slice(times, 1, max_carryover_count + 1),
        lambda start: F.struct(
            start.alias("opener"),
            F.aggregate(times, start, advance).alias("last_start"),
        ),
    )
    is_near_boundary = (times[0] < block_start + span) | (
        F.array_max(times) >= block_start + micros(_BLOCK_DURATION) - span
    )
    entry_states = (
        blocks.filter(is_near_boundary)
        .groupBy(run_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block", exit_states.alias("exits")))
            ).alias("chain")
        )
        .withColumn(
            "entry",
            _exclusive_scan(F.col("chain"), F.lit(_MIN_TIME_SENTINEL), advance_block),
        )
        .select(*run_keys, F.inline(F.arrays_zip("chain", "entry")))
        .select(F.struct(*run_keys, "chain.block").alias("place"), "entry")
    )
    return (
        blocks.join(entry_states, "place", "left")
        .withColumn(
            "open_start",
            _exclusive_scan(
                times, F.coalesce("entry", F.lit(_MIN_TIME_SENTINEL)), advance
            ),
        )
        .select(*run_keys, F.inline(F.arrays_zip("instants", "open_start")))
        .select(
            *run_keys,
            advance(F.col("open_start"), F.col("instants.at")).alias("start"),
            "instants.*"
        )
    )
