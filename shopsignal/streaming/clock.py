"""Track a stream's event-time progress across micro-batches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, shift_timestamp
from shopsignal.operators.lateness import with_watermark
from shopsignal.operators.ordering import Timeline, running_max
from shopsignal.sources.feeds import Feed
from shopsignal.streaming.job import Job

# Sentinel timestamps in epoch microseconds, thousands of years before and after any event.
BEGINNING, END = -(2**56), 2**58


def drop_future_events(events: DataFrame) -> DataFrame:
    """Drop events more than a day ahead of processing time, as they would permanently advance the event clock."""
    return events.filter(F.col("ts") <= shift_timestamp(F.current_timestamp(), DAY))


@dataclass(frozen=True)
class ClockProgress:
    """The event clock at the start (``before``) and end (``now``) of a batch, in epoch microseconds."""

    before: int
    now: int
    input_has_ended: bool

    @property
    def horizon(self) -> int:
        """The event time up to which results are due. All deadlines expire once the input has ended."""
        return END if self.input_has_ended else self.now

    def has_passed(self, deadline: Column | str) -> Column:
        return F.unix_micros(deadline) <= self.horizon

    def stamp(self, batch: DataFrame, delay: timedelta) -> DataFrame:
        """Add ``watermark_ts``, the watermark in effect when each record arrived, to a cached batch.

        The watermarks do not depend on batch boundaries as long as batches are split in ``seq`` order.
        """
        previous_max_ts = (
            None if self.before == BEGINNING else F.timestamp_micros(F.lit(self.before))
        )
        return with_watermark(batch, delay, previous_max_ts)


class EventClock:
    """Tracks the maximum ``ts`` a job has seen or, given ``feeds``, the minimum of the per-``feed`` maximums."""

    def __init__(self, job: Job, feeds: Sequence[Feed] = (), name: str = "clock"):
        self._job = job
        self._readings = job.register(name)
        ts = F.unix_micros("ts")
        self._times = {
            f"newest_{feed.name}": F.when(F.col("feed") == feed.name, ts)
            for feed in feeds
        }
        self._times = self._times or {"newest": ts}

    def advance(self, batch: DataFrame, batch_id: int) -> ClockProgress:
        previous_max = self._before(batch_id)
        max_aggs = (
            F.greatest(F.max(ts), F.lit(previous_max[name])).alias(name)
            for name, ts in self._times.items()
        )
        self._readings.save(batch.agg(*max_aggs).first().asDict(), batch_id)
        return ClockProgress(
            min(previous_max.values()),
            min(self._readings.after(batch_id).values()),
            self._job.input_has_ended,
        )

    def latest(self) -> int:
        """Return the clock value after the most recent batch."""
        return min(self._readings.latest().values(), default=BEGINNING)

    def ticks(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return ``seq`` and the new clock value ``ts`` for each record in a cached batch that advanced the clock."""
        previous_max = {
            name: F.greatest(name, F.lit(ts))
            for name, ts in self._before(batch_id).items()
        }
        clock_before = F.array_min(F.array(*previous_max.values()))
        clock_after = F.array_min(
            F.array(
                *(
                    F.greatest(previous_max[name], ts)
                    for name, ts in self._times.items()
                )
            )
        )
        running_max_aggs = {name: running_max(ts) for name, ts in self._times.items()}
        with_running_max = Timeline(batch, [], ["seq"]).before(
            batch, **running_max_aggs
        )
        return with_running_max.filter(clock_after > clock_before).select(
            "seq", F.timestamp_micros(clock_after).alias("ts")
        )

    def _before(self, batch_id: int) -> Mapping[str, int]:
        return self._readings.after(batch_id - 1) or dict.fromkeys(
            self._times, BEGINNING
        )
