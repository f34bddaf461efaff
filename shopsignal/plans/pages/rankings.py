"""Top-N page rankings over ten-minute windows sliding every five seconds, from an out-of-order access log.

The watermark trails the latest request by one second, and a window is first ranked when the watermark reaches
its end. The window accepts late events for one more minute and is then final.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import MINUTE, SECOND, micros
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.lateness import WatermarkedWindows
from shopsignal.operators.ranking import PAGE_LABEL
from shopsignal.operators.windows import sliding_windows
from shopsignal.sources.feeds import ACCESS, access_feed
from shopsignal.sources.lines import stream_feed
from shopsignal.streaming.clock import EventClock, ClockProgress
from shopsignal.streaming.intake import enforce_arrival_order, well_formed
from shopsignal.streaming.job import Job
from shopsignal.streaming.outputs import RankingReports, get_changed_rankings
from shopsignal.streaming.panes import Panes, update_top_n
from shopsignal.streaming.ranges import Ranges

PAGE_WINDOWS = sliding_windows(10 * MINUTE, 5 * SECOND)
WATERMARK_DELAY = SECOND
CLOSING_WINDOWS = WatermarkedWindows(PAGE_WINDOWS, lateness=MINUTE)
TOP_PAGES = 3

RANKING_SCHEMA = "window_end timestamp, place int, url string, requests bigint"
DISPLAY_SCHEMA = f"edition bigint, as_of timestamp, status string, {RANKING_SCHEMA}"
LATE_SCHEMA = "seq bigint, ip string, url string, ts timestamp, watermark_ts timestamp, last_window_end timestamp"


def filter_page_requests(access_log: DataFrame) -> DataFrame:
    return drop_nulls(keep_events(access_log, "http_method", "GET"), "url", "ts")


def filter_late_requests(watermarked_log: DataFrame) -> DataFrame:
    """Return page requests that arrived after all of their windows had closed."""
    late_requests = CLOSING_WINDOWS.late_events(filter_page_requests(watermarked_log))
    return late_requests.select(
        "seq", "ip", "url", "ts", "watermark_ts", "last_window_end"
    )


class PageRankings:
    """Incrementally maintains a job's ``rankings`` and ``late`` tables from micro-batches of log records."""

    def __init__(self, job: Job, top: int):
        self.table = job.keyed_table(
            "rankings", RANKING_SCHEMA, ["window_end", "place"], dated_by="window_end"
        )
        self._late = job.log_table("late", LATE_SCHEMA)
        self._panes = Panes(job, PAGE_WINDOWS, ["url string"], "requests")
        self._job = job
        self._clock = EventClock(job)
        self._top = top

    def update(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[ClockProgress, list[date]]:
        """Process a cached micro-batch and return its event-time progress and the dates whose rankings changed."""
        progress = self._clock.advance(batch, batch_id)
        records = batch.select("seq", "ip", "http_method", "url", "ts")
        watermarked_log = self._job.cached(progress.stamp(records, WATERMARK_DELAY))
        self._job.meanwhile(
            self._late.append, filter_late_requests(watermarked_log), batch_id
        )
        window_ranges = CLOSING_WINDOWS.ranges(filter_page_requests(watermarked_log))
        return progress, update_top_n(
            self._panes, self.table, window_ranges, self._top, batch_id
        )


def run_hot_pages(
    job: Job, lines: DataFrame, top: int = TOP_PAGES, zone: str = "UTC"
) -> DataFrame:
    """Rank the most requested URLs in access log lines over ten-minute windows sliding every five seconds.

    Writes ``rankings``, where a revision replaces the window's previous ranking, and their text ``reports``.
    Requests that miss all of their windows go to ``late``. Log timestamps are parsed in time zone ``zone``.
    """
    feed = access_feed(zone)
    rankings = PageRankings(job, top)
    reports = RankingReports(
        job.folder("reports"), rankings.table, "url", "requests", PAGE_LABEL
    )

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        _, changed_days = rankings.update(batch, batch_id)
        reports.write(batch_id, changed_days)

    job.process(
        feed.inspect(lines),
        well_formed(job, feed),
        enforce_arrival_order(job),
        rank_batch,
    )
    return rankings.table.read()


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested URLs per window in the landed access feed, after all revisions."""
    return run_hot_pages(
        Job.in_shared_folder(spark, "hot_pages"), stream_feed(spark, data_dir, ACCESS)
    )


def _window_status(max_event_time: int) -> Column:
    """Return a window's status as of ``max_event_time``, given in epoch microseconds."""
    window_age = max_event_time - micros(WATERMARK_DELAY) - F.unix_micros("window_end")
    return (
        F.when(window_age < 0, "provisional")
        .when(window_age < micros(CLOSING_WINDOWS.lateness), "revisable")
        .otherwise("final")
    )


def run_live_page_rankings(
    job: Job, requests: DataFrame, top: int = TOP_PAGES
) -> DataFrame:
    """Publish every provisional and revised page ranking from a stream of log records for a live display.

    Each micro-batch appends an ``edition`` to ``display`` with the full ranking of every window whose ranking
    or ``status`` changed. The status is ``provisional`` until the watermark reaches the window end, ``revisable``
    during the allowed lateness and ``final`` afterwards. Consumers should show each window's latest edition.
    """
    rankings = PageRankings(job, top)
    display_table = job.log_table("display", DISPLAY_SCHEMA)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        progress, changed_days = rankings.update(job.cached(batch), batch_id)
        candidate_ranges = Ranges.covering(
            [
                (
                    progress.before
                    - micros(WATERMARK_DELAY + CLOSING_WINDOWS.lateness),
                    progress.now,
                )
            ]
        )
        status_changes = rankings.table.during(candidate_ranges, batch_id + 1).filter(
            _window_status(progress.before) != _window_status(progress.now)
        )
        updates = (
            get_changed_rankings(rankings.table, batch_id, changed_days)
            .union(status_changes)
            .distinct()
        )
        edition = F.lit(batch_id).cast("bigint")
        as_of = F.timestamp_micros(F.lit(progress.now))
        metadata_cols = {
            "edition": edition,
            "as_of": as_of,
            "status": _window_status(progress.now),
        }
        display_table.append(updates.withColumns(metadata_cols), batch_id)

    job.process(drop_nulls(requests, "ts"), enforce_arrival_order(job), publish_batch)
    return display_table.read()
