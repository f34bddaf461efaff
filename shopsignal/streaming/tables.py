"""Exactly-once Parquet outputs for streaming jobs.

Each micro-batch writes its own directories and nothing is overwritten. Data is written to a hidden staging
directory and committed by rename, so readers never see a partial directory. Replays after a failure are
idempotent because existing directories are left as is. Like Spark checkpoints, this requires atomic renames.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import DAY, calendar_day, micros
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.storage import Location
from shopsignal.streaming.ranges import Ranges
from shopsignal.streaming.sinks import write_labelled

# Compaction fan-in: this many batches are merged into a segment, this many segments into a larger one, and so on.
PACK_SIZE = 16
# The partition Spark uses for rows with a null timestamp.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EPOCH_DAY = date(1970, 1, 1)

Part = Callable[[DataFrame], DataFrame]
# Pairs of a parent directory and the sorted IDs of the batches selected from it.
Listing = list[tuple[Location, list[int]]]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def filter_by_keys(keys_df: DataFrame, *columns: str) -> Part:
    """Return a filter that semi-joins a table with ``keys_df`` on ``columns``."""
    return lambda rows: lookup_join(
        rows, keys_df.select(*columns).distinct(), columns, "left_semi"
    )


def filter_by_clustered_ids(keys_df: DataFrame, column: str) -> Part:
    """Like ``filter_by_keys``, but adds range predicates on the table's clustering column for data skipping."""
    id_ranges = Ranges.of(keys_df, column, column)
    return lambda rows: filter_by_keys(keys_df, column)(id_ranges.select(rows, column))


def get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def write_once(
    base_dir: Location, batch_id: int, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a staging path, then commit it as ``base_dir/batch_id=N`` unless that already exists."""
    with base_dir.draft() as staging:
        write_fn(staging.path)
        _commit_staged_path(staging, base_dir / f"batch_id={batch_id}")


def _commit_staged_path(staging: Location, target: Location) -> None:
    if not target.exists():
        staging.move_to(target)


def _parse_partition_dates(partition_values: Sequence[str]) -> list[date]:
    return [
        date.fromisoformat(value)
        for value in partition_values
        if value != _NULL_PARTITION
    ]


@dataclass(frozen=True)
class ScalarStateStore:
    """Persists a small set of named integers between batches."""

    folder: Location

    def save(self, state: dict[str, int], batch_id: int) -> None:
        state_json = json.dumps(state)
        write_once(
            self.folder,
            batch_id,
            lambda path: Location(self.folder.spark, path).write_text(state_json),
        )

    def after(self, batch_id: int) -> dict[str, int]:
        state_file = self.folder / f"batch_id={batch_id}"
        return json.loads(state_file.read_text()) if state_file.exists() else {}

    def latest(self) -> dict[str, int]:
        return self.after(
            max(map(int, self.folder.partition_values("batch_id")), default=0)
        )


@dataclass(frozen=True)
class LogTable:
    """An append-only table whose directory can be read directly by any Parquet reader.

    A batch that reads the table compacts earlier batches into hidden segments, so the number of directories
    to scan grows only logarithmically with the number of batches.

    Attributes:
        dated_by: a timestamp column used to partition by day. The layout is then ``day=D/batch_id=N``, so a job
            lists and reads only the partitions it needs.
        clustered_by: an ID column to sort the files by, instead of the timestamp.
        label: if set, the first rows of every batch are also printed with this label.
    """

    folder: Location
    schema: str
    dated_by: str | None = None
    clustered_by: str | None = None
    label: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def append(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Write ``rows`` as the output of a batch and return their partition dates."""
        return self._write(rows.select(self.columns), batch_id)

    def stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append ``rows`` and read them back from storage."""
        return self.written_by(batch_id, self.append(rows, batch_id)).select(
            self.columns
        )

    def read(
        self,
        days: Collection[date] | None = None,
        before: int | None = None,
        part: Part = _identity,
    ) -> DataFrame:
        """Read the table, optionally restricted to ``days``, batch IDs below ``before``, or the ``part`` filter."""
        batches = self._batches(days, before)
        return self._current(
            part(self._scan(batches, may_pack=before is not None)), batches
        ).select(self.columns)

    def during(
        self, times: Ranges, before: int | None, part: Part = _identity
    ) -> DataFrame:
        """Like ``read``, but restricted to rows whose ``dated_by`` timestamp falls within ``times``."""
        day_starts = {day: micros(day - _EPOCH_DAY) for day in self.days()}
        days = [
            day
            for day, start in day_starts.items()
            if times.overlaps(start, start + micros(DAY) - 1)
        ]
        return self.read(
            days, before, lambda rows: part(times.select(rows, self.dated_by))
        )

    def written_by(
        self, batch_id: int, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the rows written by a single batch."""
        parents = (
            parent
            for parent in self._parents(days)
            if (parent / f"batch_id={batch_id}").exists()
        )
        return self._scan_batches([(parent, [batch_id]) for parent in parents]).drop(
            "batch_id"
        )

    def changes(self) -> DataFrame:
        """Return every row ever written, with its ``batch_id``."""
        return self._scan_batches(self._batches(None, None))

    def days(self) -> list[date]:
        """Return the table's partition dates in order."""
        return _parse_partition_dates(self.folder.partition_values("day"))

    def is_new(self, batch_id: int) -> bool:
        """Return True if no earlier batch has written to the table."""
        return not any(
            _list_batch_ids(parent, batch_id) for parent in self._parents(None)
        )

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the dates of the partitions that ``rows`` would be written to."""
        return [
            row[0]
            for row in rows.select(calendar_day(self.dated_by)).distinct().collect()
        ]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, batch_id bigint"

    def _current(self, changes: DataFrame, batches: Listing) -> DataFrame:
        return changes

    def _folded(self, changes: DataFrame) -> DataFrame:
        return changes

    def _write(self, rows: DataFrame, batch_id: int) -> list[date]:
        sort_col = self.clustered_by or self.dated_by
        days = []
        if self.dated_by:
            with self.folder.draft() as staging:
                dated_df = rows.withColumn("day", calendar_day(self.dated_by))
                dated_df.sortWithinPartitions("day", sort_col).write.partitionBy(
                    "day"
                ).parquet(staging.path)
                days = staging.partition_values("day")
                for day in days:
                    _commit_staged_path(
                        staging / f"day={day}",
                        self.folder / f"day={day}" / f"batch_id={batch_id}",
                    )
        else:
            write_once(
                self.folder,
                batch_id,
                (
                    rows.sortWithinPartitions(sort_col) if sort_col else rows
                ).write.parquet,
            )
        if (
            self.label
            and not (
                written_df := self.written_by(batch_id, _parse_partition_dates(days))
            ).isEmpty()
        ):
            write_labelled(written_df, self.label, truncate="false")
        return _parse_partition_dates(days)

    def _parents(self, days: Collection[date] | None) -> list[Location]:
        if not self.dated_by:
            return [self.folder]
        partition_values = (
            self.folder.partition_values("day") if days is None else sorted(set(days))
        )
        return [self.folder / f"day={value}" for value in partition_values]

    def _batches(self, days: Collection[date] | None, before: int | None) -> Listing:
        return [
            (parent, _list_batch_ids(parent, before)) for parent in self._parents(days)
        ]

    def _scan(self, batches: Listing, may_pack: bool = False) -> DataFrame:
        """Read each directory's oldest batches from the largest compacted segments that fit, and the rest directly."""
        segment_paths, uncompacted_batches = [], []
        for parent, ids in batches:
            while len(ids) >= PACK_SIZE:
                size = PACK_SIZE
                while size * PACK_SIZE <= len(ids):
                    size *= PACK_SIZE
                if may_pack:
                    self._fold(parent, ids[:size])
                while size > 1 and not _get_compacted_path(parent, ids[:size]).exists():
                    size //= PACK_SIZE
                if size == 1:
                    break
                segment_paths.append(_get_compacted_path(parent, ids[:size]).path)
                ids = ids[size:]
            uncompacted_batches.append((parent, ids))
        rows = self._scan_batches(uncompacted_batches)
        return (
            rows.union(
                self.folder.spark.read.schema(self._stored_schema).parquet(
                    *segment_paths
                )
            )
            if segment_paths
            else rows
        )

    def _fold(self, parent: Location, ids: list[int]) -> None:
        if not _get_compacted_path(parent, ids).exists():
            rows = self._folded(self._scan([(parent, ids)]))
            sort_col = self.clustered_by or self.dated_by
            with parent.draft() as staging:
                (rows.orderBy(sort_col) if sort_col else rows).write.parquet(
                    staging.path
                )
                _commit_staged_path(staging, _get_compacted_path(parent, ids))

    def _scan_batches(self, batches: Listing) -> DataFrame:
        reader = self.folder.spark.read.schema(self._stored_schema)
        paths = [
            (parent / f"batch_id={batch_id}").path
            for parent, ids in batches
            for batch_id in ids
        ]
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.folder.path).parquet(*paths).drop("day")


def _list_batch_ids(parent: Location, before: int | None) -> list[int]:
    ids = map(int, parent.partition_values("batch_id"))
    return sorted(batch_id for batch_id in ids if before is None or batch_id < before)


def _get_compacted_path(parent: Location, ids: list[int]) -> Location:
    return parent / "_packs" / f"{ids[0]}_to_{ids[-1]}"


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*key).orderBy(F.desc("batch_id"), "retracted")
    return (
        changes.withColumn("_age", F.row_number().over(window_spec))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def get_current_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a ``KeyedTable`` changelog, excluding retracted keys."""
    return (
        _get_latest_changes(changes, key)
        .filter(~F.col("retracted"))
        .drop("retracted", "day", "batch_id")
    )


@dataclass(frozen=True)
class KeyedTable(LogTable):
    """An upsert table in which a later row replaces the earlier one with the same ``key``.

    It is stored as a changelog: a row with ``retracted`` set is a tombstone that deletes its key, unless the same
    batch also upserts that key. ``read`` returns the current rows. It applies the ``part`` filter before resolving
    changes, so the filter may reference only the key, the timestamp and columns functionally dependent on them.
    """

    key: Sequence[str] = ()

    def append(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Upsert ``rows``, which may include their own ``retracted`` flag."""
        is_retracted = (
            F.col("retracted") if "retracted" in rows.columns else F.lit(False)
        )
        return self._write(
            rows.select(*self.columns, is_retracted.alias("retracted")), batch_id
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> list[date]:
        """Replace ``old_df``, a subset of the current rows, with ``new_df``.

        Only the diff is written, with tombstones only for rows that are deleted or whose timestamp changes.
        """
        if self.is_new(batch_id):
            return self.append(new_df, batch_id)
        sides = {"_old": old_df, "_new": new_df}
        row_struct = F.struct(*self.columns)
        versions = union_by_name(
            *(
                rows.select(*self._place, row_struct.alias(side))
                for side, rows in sides.items()
            )
        )
        pairs = versions.groupBy(self._place).agg(
            *(F.max(side).alias(side) for side in sides)
        )
        changes = pairs.filter(~F.col("_old").eqNullSafe(F.col("_new"))).withColumn(
            "_row", F.coalesce("_new", "_old")
        )
        return self.append(
            changes.select("_row.*", F.col("_new").isNull().alias("retracted")),
            batch_id,
        )

    def replace_ids(
        self, keys_df: DataFrame, new_df: DataFrame, batch_id: int
    ) -> list[date]:
        """Replace the rows whose ``clustered_by`` ID appears in ``keys_df`` with ``new_df``."""
        if self.is_new(batch_id):
            return self.append(new_df, batch_id)
        return self.revise(
            self.read(
                before=batch_id,
                part=filter_by_clustered_ids(keys_df, self.clustered_by),
            ),
            new_df,
            batch_id,
        )

    @property
    def _place(self) -> list[str]:
        return [name for name in self.columns if name in (*self.key, self.dated_by)]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, retracted boolean, batch_id bigint"

    def _current(self, changes: DataFrame, batches: Listing) -> DataFrame:
        if len({batch_id for _, ids in batches for batch_id in ids}) > 1:
            return get_current_rows(
                changes.select(*self.columns, "retracted", "batch_id"), self.key
            )
        return changes.filter(~F.col("retracted"))

    def _folded(self, changes: DataFrame) -> DataFrame:
        return _get_latest_changes(changes, self._place)
