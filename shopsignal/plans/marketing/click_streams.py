"""Streaming jobs that apply the click cap as clicks arrive."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, HOUR, SECOND, ZERO, period_boundary
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.operators.windows import sliding_windows
from shopsignal.plans.marketing.click_cap import DAILY_CAP, ClickCap
from shopsignal.sources.feeds import AD_CLICK
from shopsignal.sources.lines import stream_feed
from shopsignal.sources.tables import stream_table
from shopsignal.streaming.clock import EventClock, drop_future_events
from shopsignal.streaming.intake import (
    enforce_arrival_order,
    route_late_events,
    well_formed,
)
from shopsignal.streaming.job import Job
from shopsignal.streaming.panes import ClosedCounts, Panes, publish_counts
from shopsignal.streaming.tables import (
    KeyedTable,
    get_schema_ddl,
    filter_by_keys,
    filter_by_clustered_ids,
)

PROVINCE_WINDOWS = sliding_windows(HOUR, 5 * SECOND)
COUNT_SCHEMA = "window_end timestamp, province string, click_count bigint"
WARNING_SCHEMA = (
    "user_id bigint, ad_id bigint, click_day date, seq bigint, ts timestamp, msg string"
)
_GROUP_KEYS = ["user_id", "ad_id", "period"]


@dataclass(frozen=True)
class ClickNumberChanges:
    """Clicks whose ``click_number`` a batch assigned (``given``) or retracted (``taken``)."""

    given: DataFrame
    taken: DataFrame


class ClickCounter:
    """Ranks clicks per user and ad across batches, up to the cap plus one.

    Each batch resumes from per-group state: the click count and the last click's sort key. Click history is read
    only when a group over the cap receives a late click, which can displace another click and change the warning.
    State and history are both partitioned by ``period``, the day on which the count started.
    """

    def __init__(self, job: Job, cap: ClickCap):
        self._job = job
        self._cap = cap
        self._layout = {"dated_by": "period", "clustered_by": "user_id"}
        sort_key_ddl = ", ".join(
            f"{name} {'timestamp' if name == 'ts' else 'bigint'}" for name in cap.order
        )
        schema = f"user_id bigint, ad_id bigint, period timestamp, clicks int, {sort_key_ddl}"
        self._tallies = job.keyed_table(
            "history/click_tallies", schema, _GROUP_KEYS, **self._layout
        )
        self._place = F.struct(*cap.order)

    def update(self, clicks: DataFrame, batch_id: int) -> ClickNumberChanges:
        day = F.unix_date("click_day") if self._cap.reset else F.lit(0)
        ranked_clicks = self._cap.decisive(clicks).withColumn(
            "period", period_boundary(day.cast("bigint"), DAY)
        )
        history_table = self._job.log_table(
            "history/clicks", get_schema_ddl(ranked_clicks), **self._layout
        )
        days = history_table.append(ranked_clicks, batch_id)
        new_clicks = history_table.written_by(batch_id, days)
        if history_table.is_new(batch_id):
            self._save_tallies(new_clicks.withColumn("last", self._place), batch_id)
            return ClickNumberChanges(new_clicks, new_clicks.limit(0))

        group_state = self._job.cached(self._groups(new_clicks, days, batch_id))
        incrementally_ranked = (
            new_clicks.join(group_state.filter(~F.col("is_upset")), _GROUP_KEYS)
            .withColumn("click_number", F.col("click_number") + F.col("clicks"))
            .filter(F.col("click_number") <= self._cap.max_count + 1)
        )
        groups_to_rerank = group_state.filter("is_upset")
        prior_clicks = history_table.read(
            days, batch_id, filter_by_clustered_ids(groups_to_rerank, "user_id")
        )
        retracted = self._job.cached(
            self._cap.decisive(
                filter_by_keys(groups_to_rerank, *_GROUP_KEYS)(prior_clicks)
            )
        )
        assigned = self._job.cached(
            union_by_name(
                incrementally_ranked,
                self._cap.decisive(
                    union_by_name(
                        retracted,
                        filter_by_keys(groups_to_rerank, *_GROUP_KEYS)(new_clicks),
                    )
                ),
            )
        )
        self._save_tallies(
            assigned.withColumn("last", F.greatest("last", self._place)), batch_id
        )
        return ClickNumberChanges(assigned, retracted)

    def _groups(
        self, new_clicks: DataFrame, days: list[date], batch_id: int
    ) -> DataFrame:
        """Return the prior state of each group in a batch, with ``is_upset`` set if its clicks need reranking."""
        prior_state = self._tallies.read(
            days, batch_id, filter_by_keys(new_clicks, *_GROUP_KEYS)
        )
        prior_count = F.coalesce("clicks", F.lit(0))
        needs_rerank = (
            (prior_count > 0)
            & (prior_count + F.col("added") > self._cap.max_count)
            & (F.col("first") < F.col("last"))
        )
        return (
            new_clicks.groupBy(_GROUP_KEYS)
            .agg(F.count("*").alias("added"), F.min(self._place).alias("first"))
            .join(
                prior_state.select(*_GROUP_KEYS, "clicks", self._place.alias("last")),
                _GROUP_KEYS,
                "left",
            )
            .select(
                *_GROUP_KEYS,
                prior_count.alias("clicks"),
                "last",
                needs_rerank.alias("is_upset"),
            )
        )

    def _save_tallies(self, ranked_clicks: DataFrame, batch_id: int) -> None:
        group_state = ranked_clicks.groupBy(_GROUP_KEYS).agg(
            F.max("click_number").alias("clicks"), F.max("last").alias("last")
        )
        self._job.meanwhile(
            self._tallies.append, group_state.select("*", "last.*"), batch_id
        )


def _get_warning_table(job: Job, cap: ClickCap) -> KeyedTable:
    return job.keyed_table("warning", WARNING_SCHEMA, cap.group)


def _create_province_panes(job: Job) -> Panes:
    return Panes(job, PROVINCE_WINDOWS, ["province string"], "click_count")


def run_blacklist_warnings(
    job: Job, clicks: DataFrame, cap: int = DAILY_CAP.max_count, reset: bool = True
) -> DataFrame:
    """Flag users who click one ad more than ``cap`` times in a day, or in total if ``reset`` is false.

    Writes to ``warning``. Clicks are ranked by event time, so a late click can change which one triggers the warning.
    """
    rule = ClickCap(cap, reset=reset)
    counter = ClickCounter(job, rule)
    warning_table = _get_warning_table(job, rule)

    def write_warnings(batch: DataFrame, batch_id: int) -> None:
        warning_table.append(
            rule.warnings_of(counter.update(batch, batch_id).given), batch_id
        )

    job.process(
        clicks.select("seq", "user_id", "ad_id", "ts"),
        route_late_events(job),
        write_warnings,
    )
    return warning_table.read()


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users in the ad click log who clicked one ad more than 100 times in a day."""
    job = Job.in_shared_folder(spark, "blacklist_warnings")
    return run_blacklist_warnings(job, stream_table(spark, data_dir, "ad_click_log"))


def run_ad_clicks_by_province(
    job: Job, lines: DataFrame, cap: int = DAILY_CAP.max_count, reset: bool = True
) -> DataFrame:
    """Count ad clicks within the ``cap`` per province, in one-hour windows that slide every five seconds.

    The cap resets daily if ``reset`` is true, and each user and ad pair over it is written to ``warning``. A window is
    written to ``count result`` when event time passes its end or the input ends, and is updated if a late click arrives.
    """
    rule = ClickCap(cap, reset=reset)
    counter = ClickCounter(job, rule)
    warning_table = _get_warning_table(job, rule)
    clock = EventClock(job)
    panes = _create_province_panes(job)
    counts_table = job.keyed_table(
        "count result", COUNT_SCHEMA, ["window_end", "province"], dated_by="window_end"
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        rank_changes = counter.update(
            batch.select("seq", "user_id", "ad_id", "province", "ts"), batch_id
        )
        job.meanwhile(
            warning_table.append, rule.warnings_of(rank_changes.given), batch_id
        )
        count_deltas = union_by_name(
            rule.passed_of(rank_changes.given).withColumn("click_count", F.lit(1)),
            rule.passed_of(rank_changes.taken).withColumn("click_count", F.lit(-1)),
        )
        publish_counts(
            panes,
            counts_table,
            count_deltas,
            clock.advance(drop_future_events(batch), batch_id),
            batch_id,
        )

    job.process_and_close(
        AD_CLICK.inspect(lines),
        well_formed(job, AD_CLICK),
        route_late_events(job),
        update_counts,
    )
    return counts_table.read()


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the cap from the raw ad click feed, per province and one-hour sliding window."""
    job = Job.in_shared_folder(spark, "ad_clicks_by_province")
    return run_ad_clicks_by_province(job, stream_feed(spark, data_dir, AD_CLICK))


def run_closed_province_clicks(
    job: Job,
    lines: DataFrame,
    cap: int = DAILY_CAP.max_count,
    delay: timedelta = ZERO,
    reset: bool = False,
) -> DataFrame:
    """Apply the ``cap`` in arrival order, and append each one-hour sliding window's click counts per province once.

    The cap is a lifetime limit, or daily with ``reset``. A window is written to ``count result`` when a click ``delay``
    past its end arrives; open windows are only returned, with a null ``closed_seq``. Users over the cap are written to
    ``warning``, and clicks within the cap that are late for any of their windows to ``too_late``.
    """
    rule = ClickCap(cap, reset=reset, order=ARRIVAL_ORDER)
    counter = ClickCounter(job, rule)
    warning_table = job.log_table("warning", WARNING_SCHEMA)
    counts_table = job.log_table(
        "count result", f"{COUNT_SCHEMA}, closed_seq bigint", dated_by="window_end"
    )
    counts = ClosedCounts(job, _create_province_panes(job), counts_table, delay)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        def apply_cap(clicks: DataFrame) -> DataFrame:
            ranked_clicks = counter.update(clicks, batch_id).given
            job.meanwhile(
                warning_table.append, rule.warnings_of(ranked_clicks), batch_id
            )
            return rule.passed_of(ranked_clicks).select(clicks.columns)

        counts.add(batch.select(AD_CLICK.columns), apply_cap, batch_id)

    job.process(
        AD_CLICK.inspect(lines),
        well_formed(job, AD_CLICK),
        enforce_arrival_order(job),
        update_counts,
    )
    return counts.read()


def closed_province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw feed clicks per province and one-hour sliding window, as of window close, with a lifetime cap."""
    job = Job.in_shared_folder(spark, "closed_province_clicks", console=True)
    return run_closed_province_clicks(job, stream_feed(spark, data_dir, AD_CLICK))
