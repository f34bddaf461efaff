"""Jobs that move lines between text files, topics and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.joins import union_by_name
from shopsignal.sources.feeds import BEHAVIOR, Feed
from shopsignal.sources.lines import read_unnumbered_lines
from shopsignal.sources.topics import (
    BEHAVIOR_TOPIC,
    Consumer,
    read_messages,
    read_topic,
    write_topic,
)
from shopsignal.streaming.intake import get_quarantine_table
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import get_schema_ddl


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match its feed's format."""


def run_ingest(
    job: Job, lines: DataFrame, feed: Feed, strict: bool = False
) -> DataFrame:
    """Load a stream of lines into the typed table named after ``feed``, and quarantine the malformed ones.

    With ``strict``, a malformed line fails the job before any row of its batch is written. A rerun loads
    only unprocessed input. Returns each line's parsed record or ``error``, with its ``seq`` and, if it came
    from a topic, its partition and offset.
    """
    parsed = feed.inspect(lines)
    records_table = job.log_table(
        feed.name, get_schema_ddl(parsed.drop("feed", "line", "error")), dated_by="ts"
    )
    quarantine_table = get_quarantine_table(job, feed, parsed)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        malformed = job.cached(batch).filter(F.col("error").isNotNull())
        if strict and (malformed_row := malformed.first()):
            raise MalformedLineError(
                f"malformed {feed.name} line {malformed_row.seq}: {malformed_row.error}"
            )
        records_table.append(batch.filter(F.col("error").isNull()), batch_id)
        quarantine_table.append(malformed, batch_id)

    job.process(parsed, load_batch)
    return union_by_name(records_table.read(), quarantine_table.read().drop("line"))


def run_consume_topic(
    job: Job, source: str, topic: str = BEHAVIOR_TOPIC, consumer: Consumer = Consumer()
) -> DataFrame:
    """Consume a topic of behavior lines in batches, writing each message once to ``behavior`` or the quarantine table.

    A rerun resumes from each partition's checkpointed offset. Returns one row per ingested message.
    """
    ingested = run_ingest(job, read_topic(job.spark, source, topic, consumer), BEHAVIOR)
    field_names = (field.name for field in BEHAVIOR.fields)
    return ingested.select(
        "topic_partition",
        "message_offset",
        F.col("error").isNull().alias("well_formed"),
        *field_names,
    )


def publish_lines(
    spark: SparkSession,
    source: str,
    destination: str,
    topic: str = BEHAVIOR_TOPIC,
    line_end: str | None = None,
) -> DataFrame:
    """Publish every line of the text files at ``source`` to ``topic``, unparsed and without a message key.

    Returns the topic's messages as read back from ``destination``, a broker or a directory that emulates one.
    """
    write_topic(
        read_unnumbered_lines(spark, source, line_end=line_end), destination, topic
    )
    return read_messages(spark, destination, [topic], streaming=False).select(
        "topic",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("line"),
        F.length("value").alias("value_bytes"),
    )


def run_land_messages(job: Job, messages: DataFrame) -> DataFrame:
    """Write each message in the stream exactly once, as text, to the ``messages`` output, partitioned by topic.

    Returns one summary row per topic, covering all messages written so far.
    """
    decoded = messages.select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("line")
    )
    landed = job.append_to("messages", decoded, partition_by=["topic"])
    return landed.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("line").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).alias("total_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
