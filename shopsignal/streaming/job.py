"""Streaming job execution: output directory, checkpoints, triggers and end-of-input handling."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopsignal.functions.time import format_interval
from shopsignal.operators.joins import union_by_name
from shopsignal.session import SHUFFLE_PARTITIONS, default_settings, shuffle_partitions
from shopsignal.sources.feeds import Feed
from shopsignal.storage import Location, generate_output_path
from shopsignal.streaming.tables import KeyedTable, LogTable, ScalarStateStore

# Takes a micro-batch and its ID, and returns the input for the next step, if any.
Step = Callable[[DataFrame, int], object]

INITIAL_BATCH = -1

STATE_SETTINGS = {
    # Keep state on disk rather than on the heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge events into sessions before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
MOUNTED_FOLDER_SETTINGS = {
    # On a mounted directory, the default manager spawns several shell processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass
class Job:
    """A single run of a streaming job. Reusing an earlier run's ``output`` resumes from its checkpoints.

    Attributes:
        output: the directory for the job's tables, intermediate data and checkpoints.
        follow: the trigger interval for running continuously. If unset, the job processes the available data,
            treats that as the end of the input and returns.
        max_lateness: bounds the job's state by routing events to ``too_late`` if they lag the latest event of
            earlier batches by more than this. If unset, all events are processed, except in append-only jobs,
            which each define their own default.
        console: print the first rows of each batch of each output, labelled with the output's name.
    """

    spark: SparkSession
    output: str
    follow: timedelta | None = None
    max_lateness: timedelta | None = None
    console: bool = False
    input_has_ended: bool = field(default=False, init=False, repr=False)
    _writers: dict[str, DataStreamWriter] = field(
        default_factory=dict, init=False, repr=False
    )
    _current: threading.local = field(
        default_factory=threading.local, init=False, repr=False
    )

    @classmethod
    def in_shared_folder(
        cls, spark: SparkSession, name: str, console: bool = False
    ) -> "Job":
        return cls(spark, generate_output_path(spark, name), console=console)

    def folder(self, name: str) -> Location:
        return Location(self.spark, self.output) / name

    def log_table(self, name: str, schema: str, **layout: str | None) -> LogTable:
        """Return the append-only table ``name``. Top-level tables in the job's directory are its outputs."""
        return LogTable(self.folder(name), schema, label=self._label(name), **layout)

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], **layout: str | None
    ) -> KeyedTable:
        return KeyedTable(
            self.folder(name), schema, label=self._label(name), key=key, **layout
        )

    def register(self, name: str) -> ScalarStateStore:
        return ScalarStateStore(self.folder(f"history/{name}"))

    def parse(self, feed: Feed, lines: DataFrame) -> DataFrame:
        """Parse a stream of lines for aggregation. A second query writes malformed lines to ``quarantine/<feed>``."""
        self._add_file_sink(f"quarantine/{feed.name}", feed.rejects(lines))
        return feed.records(lines)

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Open the thread-local batch scope that ``cached`` and ``meanwhile`` register their cleanup with."""
        with ExitStack() as self._current.cleanup:
            yield

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the current batch completes."""
        self._current.cleanup.callback(df.unpersist)
        return df.persist()

    def meanwhile(self, write_fn: Callable[..., object], *args: object) -> None:
        """Start a background write, awaited at the end of the batch. Nothing else in the batch may read its output."""
        executor = self._current.cleanup.enter_context(ThreadPoolExecutor(1))
        self._current.cleanup.callback(
            executor.submit(
                inheritable_thread_target(self.spark)(write_fn), *args
            ).result
        )

    def load_once(self, load_fn: Callable[[int], object]) -> None:
        """Run the initial load as a batch before the first micro-batch, unless an earlier run completed it."""
        success_marker = self.folder("checkpoints/initial_load")
        if not success_marker.exists():
            with self.batch():
                load_fn(INITIAL_BATCH)
            success_marker.create()

    def prepare(self, name: str, df: DataFrame, *steps: Step) -> None:
        """Add a query that stages the job's input. It runs to completion now, or concurrently if ``follow`` is set."""
        self._add_steps(name, df, steps, "append")
        if not self.follow:
            self._run()

    def process(self, df: DataFrame, *steps: Step, mode: str = "update") -> None:
        """Run the job, applying ``steps`` to the new or updated rows in each micro-batch of ``df``.

        After a failure, the last batch is replayed with the same ID and rows.
        """
        self._add_steps("results", df, steps, mode)
        self._run()

    def process_and_close(self, df: DataFrame, *steps: Step) -> None:
        """Like ``process``, for steps that buffer results. A bounded run ends with an ``input_has_ended`` batch.

        An empty marker file triggers that batch even without new input, and Spark assigns its batch ID.
        """
        marker_dir = self.folder("history/ends_of_input")
        marker_dir.create()
        df = union_by_name(
            df, self.spark.readStream.text(marker_dir.path).drop("value")
        )
        if self.follow or _has_limited_batches(df):
            self.process(df, *steps)
        if not self.follow:
            (marker_dir / uuid.uuid4().hex).write_text("")
            self.input_has_ended = True
            try:
                self.process(df, *steps)
            finally:
                self.input_has_ended = False

    def append_to(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Run the job, appending ``df`` to the Parquet table ``name``, and return that table."""
        self._add_file_sink(name, df, partition_by)
        self._run()
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.folder(name).path)
            .select(df.columns)
        )

    def wait_for(self, queries: list[StreamingQuery]) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]

    def _label(self, name: str) -> str | None:
        return name if self.console and "/" not in name else None

    def _add_steps(
        self, name: str, df: DataFrame, steps: Sequence[Step], mode: str
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.batch():
                for step in steps:
                    batch_df = step(batch_df, batch_id)

        self._writers[name] = df.writeStream.outputMode(mode).foreachBatch(
            process_batch
        )

    def _add_file_sink(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.writeStream.format("parquet").option("path", self.folder(name).path)
        self._writers[name] = (
            writer.partitionBy(*partition_by) if partition_by else writer
        )

    def _run(self) -> None:
        """Run all pending queries concurrently."""
        trigger = (
            {"processingTime": format_interval(self.follow)}
            if self.follow
            else {"availableNow": True}
        )
        settings = {
            **STATE_SETTINGS,
            SHUFFLE_PARTITIONS: str(shuffle_partitions(self.spark)),
        }
        if self.folder("checkpoints").is_mounted():
            settings |= MOUNTED_FOLDER_SETTINGS
        writers, self._writers = self._writers, {}
        queries: list[StreamingQuery] = []
        try:
            with default_settings(self.spark, settings):
                # Start in reverse order, because the main query was added last and takes the longest.
                for name, writer in reversed(writers.items()):
                    checkpoint = self.folder(f"checkpoints/{name}").path
                    queries.append(
                        writer.option("checkpointLocation", checkpoint)
                        .trigger(**trigger)
                        .start()
                    )
            self.wait_for(queries)
        finally:
            for query in queries:
                query.stop()


def _has_limited_batches(df: DataFrame) -> bool:
    """Check for a source rate limit such as ``maxFilesPerTrigger``. Without one, a batch reads all available data."""
    return "pertrigger" in df._jdf.queryExecution().analyzed().treeString().lower()
