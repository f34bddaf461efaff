"""Read and write message topics, backed by a Kafka broker or a directory that emulates one.

A location is either ``kafka://host:port[,host:port]``, which requires Spark's Kafka connector on the
classpath, or a directory of Parquet files with the connector's columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.sources.lines import number_lines
from shopsignal.sources.tables import stream_parquet
from shopsignal.storage import Location

BEHAVIOR_TOPIC = "hotitems"
MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint"
BROKER_PREFIX = "kafka://"
MAX_TOPIC_PARTITIONS = 2**16


def broker_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(BROKER_PREFIX)}


@dataclass(frozen=True)
class Consumer:
    """Consumer settings for reading topics.

    Attributes:
        properties: Kafka client properties, such as ``security.protocol``. Ignored for directory sources.
        batch_size: maximum messages per micro-batch. Directory sources read at least one whole file per batch.
    """

    properties: Mapping[str, str] = field(default_factory=dict)
    batch_size: int | None = None

    def options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the connector options to read ``topics`` (all topics if empty) from the earliest offset."""
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_size)} if self.batch_size else {}
        )
        client_options = {
            f"kafka.{name}": value for name, value in self.properties.items()
        }
        return {
            **subscription,
            "startingOffsets": "earliest",
            **rate_limit,
            **client_options,
        }


def read_messages(
    spark: SparkSession,
    location: str,
    topics: Sequence[str] = (),
    streaming: bool = True,
    consumer: Consumer = Consumer(),
) -> DataFrame:
    """Read messages from ``topics`` (all topics if empty) without decoding their binary values."""
    if location.startswith(BROKER_PREFIX):
        reader = spark.readStream if streaming else spark.read
        return (
            reader.format("kafka")
            .options(**broker_options(location) | consumer.options(topics))
            .load()
        )
    if streaming:
        files_per_batch = consumer.batch_size and max(
            1, consumer.batch_size // _get_max_messages_per_file(spark, location)
        )
        messages = stream_parquet(spark, location, MESSAGE_SCHEMA, files_per_batch)
    else:
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(location)
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def _get_max_messages_per_file(spark: SparkSession, directory: str) -> float:
    """Return the largest message count of any file in the directory, or infinity if there are no messages."""
    counts_per_file = (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(directory)
        .groupBy("_metadata.file_path")
        .count()
    )
    return counts_per_file.agg(F.max("count")).first()[0] or float("inf")


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str = BEHAVIOR_TOPIC,
    consumer: Consumer = Consumer(),
) -> DataFrame:
    """Read a topic as a stream of ``seq``, ``line``, ``topic_partition`` and ``message_offset``.

    ``seq`` is unique and increases within each partition. There is no ordering across partitions, so jobs that
    depend on arrival order reject multi-partition topics.
    """
    return read_messages(spark, location, [topic], consumer=consumer).select(
        (F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("value").cast("string").alias("line"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("message_offset"),
    )


def write_topic(
    unnumbered_lines: DataFrame, location: str, topic: str = BEHAVIOR_TOPIC
) -> None:
    """Publish each line from ``read_unnumbered_lines`` as a message with a null key and a UTF-8 encoded value.

    Kafka assigns its own offsets. In a directory, offsets follow read order, after the topic's existing messages.
    """
    message_cols = [
        F.lit(None).cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    ]
    if location.startswith(BROKER_PREFIX):
        unnumbered_lines.select(message_cols).write.format("kafka").options(
            **broker_options(location)
        ).save()
        return
    numbered, line_count = number_lines(unnumbered_lines)
    offset = F.col("seq") + _reserve_offsets(
        unnumbered_lines.sparkSession, location, topic, line_count
    )
    messages = numbered.select(
        *message_cols, F.lit(0).alias("partition"), offset.alias("offset")
    )
    messages.write.mode("append").parquet(location)


def _reserve_offsets(
    spark: SparkSession, directory: str, topic: str, count: int
) -> int:
    """Reserve ``count`` offsets and return the first. Scans the topic only if it has no end-offset marker."""
    messages_dir = Location(spark, directory)
    offsets_dir = messages_dir / "_offsets" / quote(topic, safe="")
    start_offset = max(map(int, offsets_dir.partition_values("end")), default=0)
    if start_offset == 0 and messages_dir.exists():
        start_offset = (
            read_messages(spark, directory, [topic], streaming=False)
            .agg(F.max("offset") + 1)
            .first()[0]
            or 0
        )
    (offsets_dir / f"end={start_offset + count}").create()
    return start_offset
