"""Incremental recomputation for exact results on an out-of-order stream.

When results depend on event order, a late event can add, change or retract a result long after it was
published, so no finite watermark gives exact results. The job therefore stores its events in a table, which
holds far more than a state store and does not pin a key to a single task. Each micro-batch finds the
(key, time slot) pairs that its events can affect, runs the batch operator on the events around those pairs,
and writes the diff against the previously published results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, HOUR, MINUTE, ZERO, micros, period_number
from shopsignal.operators.joins import lookup_join
from shopsignal.streaming.clock import ClockProgress
from shopsignal.streaming.job import Job
from shopsignal.streaming.ranges import Ranges
from shopsignal.streaming.tables import KeyedTable, LogTable, get_schema_ddl

_SLOT_LENGTHS = (MINUTE, 15 * MINUTE, HOUR, DAY)


@dataclass(frozen=True)
class KeyTimeSlots:
    """A set of (key, time slot) pairs, restricted to the time ranges in ``times``."""

    members: DataFrame
    slot: timedelta
    times: Ranges

    def select(self, df: DataFrame, time_col: str) -> DataFrame:
        return self._of_members(self.times.select(df, time_col), time_col)

    def read(self, table: LogTable, before: int) -> DataFrame:
        return table.during(
            self.times, before, lambda df: self._of_members(df, table.dated_by)
        )

    def _of_members(self, df: DataFrame, time_col: str) -> DataFrame:
        with_slot = df.withColumn("_slot", period_number(time_col, self.slot))
        return lookup_join(
            with_slot, self.members, self.members.columns, "left_semi"
        ).select(df.columns)


@dataclass(frozen=True)
class DependencyWindow:
    """The events a result depends on: those with the same key, from ``back`` before its time to ``ahead`` after."""

    keys: Sequence[str]
    back: timedelta = ZERO
    ahead: timedelta = ZERO

    def around(
        self, events: DataFrame, time_col: str
    ) -> tuple[KeyTimeSlots, KeyTimeSlots]:
        """Return the (key, time slot) pairs that ``events`` can affect, and the pairs needed to recompute them."""
        slot_length = next(
            (
                length
                for length in _SLOT_LENGTHS
                if length >= max(self.back, self.ahead)
            ),
            DAY,
        )
        event_slot = period_number(time_col, slot_length)

        def expand_key_slots(slots_before: int, slots_after: int) -> DataFrame:
            slots = F.explode(
                F.sequence(event_slot - slots_before, event_slot + slots_after)
            ).alias("_slot")
            return events.select(*self.keys, slots).distinct()

        lookback = -(-self.back // slot_length)
        lookahead = -(-self.ahead // slot_length)
        affected_ranges = Ranges.of_times(events, time_col, time_col).widened(
            micros(self.ahead), micros(self.back)
        )
        required_ranges = affected_ranges.widened(micros(self.back), micros(self.ahead))
        return KeyTimeSlots(
            expand_key_slots(lookahead, lookback), slot_length, affected_ranges
        ), KeyTimeSlots(
            expand_key_slots(lookahead + lookback, lookahead + lookback),
            slot_length,
            required_ranges,
        )


@dataclass(frozen=True)
class BatchRefresh:
    """The incremental refresh for one micro-batch. Compute results from ``events`` and pass them to ``publish``.

    Attributes:
        fresh: the new events in this batch.
        events: the new events plus the stored events needed for recomputation.
        affected: the keys and time slots whose results may have changed; None if there is no earlier history.
    """

    batch_id: int
    fresh: DataFrame
    events: DataFrame
    affected: KeyTimeSlots | None

    def published(self, table: KeyedTable) -> DataFrame:
        """Read the affected rows of ``table`` as they were before this batch."""
        return (
            table.read([])
            if self.affected is None
            else self.affected.read(table, before=self.batch_id)
        )

    def publish(self, table: KeyedTable, results: DataFrame) -> list[date]:
        """Replace the affected rows of ``table`` with those of ``results``, and return the days that changed."""
        if self.affected is None:
            return table.append(results, self.batch_id)
        return table.revise(
            self.published(table),
            self.affected.select(results, table.dated_by),
            self.batch_id,
        )


@dataclass(frozen=True)
class EventHistory:
    """A job's event history, stored in ``history/<name>`` and partitioned by the day of the ``time`` column.

    ``waits`` defines event-time timers for results that are due a fixed duration after an event, such as
    timeouts. An event is reprocessed by the batch whose ``progress`` advances the stream past its deadline.
    """

    job: Job
    name: str
    reach: DependencyWindow
    time: str = "ts"
    waits: Sequence[timedelta] = ()

    def add(
        self, batch: DataFrame, batch_id: int, progress: ClockProgress | None = None
    ) -> BatchRefresh:
        table = self.job.log_table(
            f"history/{self.name}", get_schema_ddl(batch), dated_by=self.time
        )
        trigger_events = new_events = table.stored(batch, batch_id)
        if table.is_new(batch_id):
            return BatchRefresh(batch_id, new_events, new_events, None)
        if self.waits:
            expired_ranges = Ranges.covering(
                (progress.before - delay, progress.horizon - delay)
                for delay in map(micros, self.waits)
            )
            trigger_events = new_events.union(table.during(expired_ranges, batch_id))
        affected_slots, required_slots = self.reach.around(trigger_events, self.time)
        self.job.cached(affected_slots.members)
        return BatchRefresh(
            batch_id,
            new_events,
            self.job.cached(required_slots.read(table, batch_id + 1)),
            affected_slots,
        )
