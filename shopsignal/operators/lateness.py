"""Deterministic watermarks and late-event detection.

Spark's built-in watermark advances once per micro-batch, so the events it drops depend on batch boundaries. This
module computes the watermark per record from the arrival sequence number ``seq``, so it is the same on every run.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import shift_timestamp
from shopsignal.operators.ordering import Timeline, running_max
from shopsignal.operators.windows import Windows


def with_watermark(
    events: DataFrame, delay: timedelta, prior_max_ts: Column | None = None
) -> DataFrame:
    """Add ``watermark_ts``: the maximum ``ts`` of earlier arrivals minus ``delay``, or null for the first arrival.

    ``prior_max_ts`` is the maximum event time seen before any of ``events`` arrived.
    """
    with_max_ts = Timeline(events, [], ["seq"]).before(
        events, watermark_ts=running_max(F.col("ts"))
    )
    max_ts = (
        F.col("watermark_ts")
        if prior_max_ts is None
        else F.greatest("watermark_ts", prior_max_ts)
    )
    return with_max_ts.withColumn("watermark_ts", shift_timestamp(max_ts, -delay))


@dataclass(frozen=True)
class WatermarkedWindows:
    """Windows that accept events until the watermark passes their end by the allowed ``lateness``."""

    windows: Windows
    lateness: timedelta

    def first_open(self) -> Column:
        """Return the earliest of an event's windows that was still open when it arrived."""
        oldest_open = self.windows.first(
            shift_timestamp("watermark_ts", -self.lateness)
        )
        return F.greatest(self.windows.first("ts"), oldest_open)

    def ranges(self, watermarked: DataFrame) -> DataFrame:
        """Add the range of windows each event contributes to. The range is empty for a late event."""
        return watermarked.withColumns(
            {"first_window": self.first_open(), "last_window": self.windows.last("ts")}
        )

    def late_events(self, watermarked: DataFrame) -> DataFrame:
        """Return events that arrived after all their windows had closed, adding ``last_window_end``."""
        last = self.windows.last("ts")
        return watermarked.filter(self.first_open() > last).withColumn(
            "last_window_end", self.windows.end(last)
        )
