"""Batch and streaming readers for the shop's Parquet tables.

In every log table, ``seq`` is the collector's arrival sequence number and ``ts`` is the event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shopsignal.storage import Location

SCHEMAS = {
    "behavior_log": (
        "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp"
    ),
    "access_log": "seq bigint, ip string, user_id string, ts timestamp, http_method string, url string",
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp",
    "login_log": "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
    "order_log": "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
    "receipt_log": "seq bigint, tx_id string, pay_channel string, ts timestamp",
    "marketing_log": "seq bigint, user_id string, behavior string, channel string, ts timestamp",
    "raw_lines": "seq bigint, feed string, line string",
    "account_reviews": "review_id bigint, user_id bigint, verdict string, opened_on date",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's existing and newly added files as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(to_streamable_path(spark, path))
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads at most ``files_per_batch`` files per micro-batch, oldest first."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a matching glob, since Spark only streams directories and globs."""
    if not Location(spark, path).is_file():
        return path
    parent_dir, separator, filename = path.rpartition("/")
    return f"{parent_dir}{separator}{{{filename}}}"
