"""Read raw lines from text files or the landing table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.sources.feeds import Feed
from shopsignal.sources.tables import (
    create_file_stream_reader,
    read_table,
    stream_table,
    to_streamable_path,
)
from shopsignal.storage import materialize

LINE_SCHEMA = "seq bigint, line string"


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``seq`` and ``line`` from the collector's headerless text files.

    The collector writes the arrival sequence number, a tab and then the raw line. A sequence number alone
    represents a message without a body, whose ``line`` is null.
    """
    if streaming:
        raw_df = create_file_stream_reader(spark, files_per_batch).text(
            to_streamable_path(spark, path), lineSep="\n"
        )
    else:
        raw_df = spark.read.text(path, lineSep="\n")
    parts = F.split("value", "\t", 2)
    return raw_df.select(
        F.get(parts, 0).cast("bigint").alias("seq"), F.get(parts, 1).alias("line")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``seq`` and ``line`` to a new directory, in the format expected by ``read_lines``."""
    lines.select(F.concat_ws("\t", "seq", "line")).write.text(path)


def read_unnumbered_lines(
    spark: SparkSession, path: str, streaming: bool = False, line_end: str | None = None
) -> DataFrame:
    """Read plain text files, returning each ``line`` with the input ``split`` it came from.

    If ``line_end`` is not set, LF, CR and CRLF are all treated as line separators.
    """
    reader = spark.readStream if streaming else spark.read
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return reader.text(to_streamable_path(spark, path), lineSep=line_end).select(
        split, F.col("value").alias("line")
    )


def number_lines(unnumbered_lines: DataFrame) -> tuple[DataFrame, int]:
    """Return ``seq`` and ``line``, plus the line count, for a batch taken directly from ``read_unnumbered_lines``.

    Lines are numbered from 0 by file name and position. No lines are shuffled: a first pass counts each split,
    and the broadcast table has one row per split, so it scales like the task list Spark builds for any scan.
    """
    indexed = unnumbered_lines.withColumn("_row", F.monotonically_increasing_id())
    split_stats = indexed.groupBy("split").agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(Window.orderBy("split")) - F.col("lines")
    split_stats = materialize(
        split_stats.withColumn("_shift", preceding_line_count - F.col("_first_row"))
    )
    numbered = indexed.join(F.broadcast(split_stats), "split", "left")
    line_count = split_stats.agg(F.sum("lines")).first()[0] or 0
    return (
        numbered.select((F.col("_row") + F.col("_shift")).alias("seq"), "line"),
        line_count,
    )


def filter_feed_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Filter the landing table to the lines of one feed."""
    return raw_lines.filter(F.col("feed") == feed.name).select("seq", "line")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return filter_feed_lines(read_table(spark, data_dir, "raw_lines"), feed)


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return filter_feed_lines(stream_table(spark, data_dir, "raw_lines"), feed)
