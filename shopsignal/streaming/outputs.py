"""Labelled outputs and text reports."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import union_by_name
from shopsignal.operators.ranking import format_ranking_report, write_reports
from shopsignal.storage import Location
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import KeyedTable, filter_by_keys, write_once


class RoutedOutputs:
    """Routes rows to one table per value of ``column``, named after that value."""

    def __init__(
        self,
        job: Job,
        column: str,
        labels: Iterable[str],
        schema: str,
        key: Sequence[str],
        **layout: str
    ):
        self._job, self._column = job, column
        self.tables = {
            label: job.keyed_table(label, schema, key, **layout) for label in labels
        }

    def route(
        self, df: DataFrame, write_fn: Callable[[KeyedTable, DataFrame], object]
    ) -> None:
        """Cache ``df`` and concurrently write each label's rows to its table using ``write_fn``."""
        df = self._job.cached(df)
        for label, table in self.tables.items():
            self._job.meanwhile(
                write_fn, table, df.filter(F.col(self._column) == label)
            )

    def read(self) -> DataFrame:
        """Return the union of the current rows of all output tables."""
        return union_by_name(*(table.read() for table in self.tables.values()))


@dataclass(frozen=True)
class RankingReports:
    """Writes text reports for a ranking table. A window is reported again whenever its ranking changes."""

    folder: Location
    rankings: KeyedTable
    entry: str
    score: str
    label: str

    def write(self, batch_id: int, days: Collection[date]) -> None:
        """Write reports for the windows on ``days`` that the batch changed."""
        reports = format_ranking_report(
            get_changed_rankings(self.rankings, batch_id, days),
            self.entry,
            self.score,
            self.label,
        )
        write_once(self.folder, batch_id, lambda path: write_reports(reports, path))


def get_changed_rankings(
    rankings: KeyedTable, batch_id: int, days: Collection[date]
) -> DataFrame:
    """Return the full ranking of each window that the batch changed, as of the end of that batch."""
    if rankings.is_new(batch_id):
        return rankings.read(days, batch_id + 1)
    return rankings.read(
        days,
        batch_id + 1,
        filter_by_keys(rankings.written_by(batch_id, days), "window_end"),
    )
