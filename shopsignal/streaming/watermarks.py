"""Append-only operators built on Spark's native watermark.

Each result is emitted once the watermark passes it, and its state is then evicted. Spark silently drops events
that arrive behind the watermark, so an upstream query writes those to ``too_late`` and stages the on-time
events. The operator reads only the staged events.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.time import ZERO, format_interval
from shopsignal.operators.windows import Windows
from shopsignal.sources.feeds import Feed
from shopsignal.sources.tables import stream_parquet
from shopsignal.streaming.clock import drop_future_events
from shopsignal.streaming.intake import get_allowed_lateness, route_late_events
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import get_schema_ddl

# Spark tracks the watermark in milliseconds and also drops events whose timestamp equals it.
_TIE_MARGIN = timedelta(milliseconds=1)
_RANKING_BUCKETS = 4096


def with_bounded_watermark(events: DataFrame, delay: timedelta = ZERO) -> DataFrame:
    """Add a watermark on ``ts`` that lets events lag the latest one by ``delay``. The default suits ordered input."""
    return events.withWatermark("ts", format_interval(delay + _TIE_MARGIN))


class OnTimeEvents:
    """Stages the events within the job's ``max_lateness`` (or ``default``, if unset) in ``history/timely``.

    If ``feeds`` are given, lateness is measured against the slowest feed.
    """

    def __init__(
        self,
        job: Job,
        events: DataFrame,
        default: timedelta,
        feeds: Sequence[Feed] = (),
    ):
        self.lateness = get_allowed_lateness(job, default)
        self._job = job
        self._table = job.log_table("history/timely", get_schema_ddl(events))
        job.prepare(
            "timely", events, route_late_events(job, feeds, default), self._table.append
        )

    def stream(self) -> DataFrame:
        """Stream the staged events, except far-future ones that would push the watermark past all upcoming events."""
        return drop_future_events(
            stream_parquet(
                self._job.spark,
                f"{self._table.folder.path}/batch_id=*",
                self._table.schema,
            )
        )

    def append_closed(
        self, name: str, operator: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run the job, appending the results of a watermarked ``operator`` to the table ``name`` once they are final.

        Returns that table plus the results that the watermark has not yet finalized, flagged with ``is_open``.
        """
        result_stream = operator(self.stream())
        output_table = self._job.log_table(name, get_schema_ddl(result_stream))
        self._job.process(result_stream, output_table.append, mode="append")
        closed_df = output_table.read()
        open_df = operator(self._table.read()).exceptAll(closed_df)
        return closed_df.withColumn("is_open", F.lit(False)).union(
            open_df.withColumn("is_open", F.lit(True))
        )


def apply_max_lateness(job: Job, events: DataFrame) -> DataFrame:
    """Return a watermarked ``OnTimeEvents`` stream if the job sets ``max_lateness``, otherwise ``events`` unchanged."""
    if job.max_lateness is None:
        return events
    return with_bounded_watermark(
        OnTimeEvents(job, events, job.max_lateness).stream(), job.max_lateness
    )


def event_window(windows: Windows) -> Column:
    """Return a ``window`` grouping column whose state a watermark can evict. Suitable only for small overlaps."""
    return F.window("ts", format_interval(windows.size), format_interval(windows.slide))


def activity_window(gap_duration: timedelta) -> Column:
    """Return a session window grouping column that closes after more than ``gap_duration`` of inactivity."""
    return F.session_window("ts", format_interval(gap_duration))


def closed_top_n(
    events: DataFrame, key_col: str, windows: Windows, score_col: str, n: int
) -> DataFrame:
    """Return the ``n`` most frequent keys of each window as it closes, breaking ties by ascending key.

    The top ``n`` are computed per hash bucket first, so no task collects all keys of a window.
    """

    def top_n(candidates: Column) -> Column:
        return F.slice(F.sort_array(candidates), 1, n).alias("best")

    counts_df = events.groupBy(event_window(windows), key_col).count()
    bucket = F.pmod(F.xxhash64(key_col), _RANKING_BUCKETS)
    sort_key = F.struct((-F.col("count")).alias("rank"), key_col)
    bucket_top_df = counts_df.groupBy("window", bucket).agg(
        top_n(F.collect_list(sort_key))
    )
    window_top_df = bucket_top_df.groupBy("window").agg(
        top_n(F.flatten(F.collect_list("best")))
    )
    return window_top_df.select("window", F.posexplode("best")).select(
        F.col("window.end").alias("window_end"),
        (F.col("pos") + 1).alias("place"),
        f"col.{key_col}",
        (-F.col("col.rank")).alias(score_col),
    )
