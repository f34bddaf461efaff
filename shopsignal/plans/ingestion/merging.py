"""Incremental merge of raw behavior lines into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import calendar_day
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.sources.feeds import BEHAVIOR
from shopsignal.sources.lines import stream_feed
from shopsignal.sources.tables import read_table
from shopsignal.streaming.intake import route_late_events, well_formed
from shopsignal.streaming.job import INITIAL_BATCH, Job

RECORD_KEY_COLUMNS = [field.name for field in BEHAVIOR.fields]


def run_merge_behavior(job: Job, logged: DataFrame, lines: DataFrame) -> DataFrame:
    """Seed the ``behavior`` table from ``logged``, then insert the new records from ``lines``.

    A record that matches an existing one on every column except ``seq`` is skipped as a duplicate. Only date partitions
    with incoming records are read or written. Returns daily row counts: before, inserted, skipped and after.
    """
    behavior_table = job.log_table("behavior", BEHAVIOR.schema, dated_by="ts")
    input_counts_table = job.log_table(
        "history/offered", "event_day date, offered bigint"
    )
    event_day = calendar_day("ts").alias("event_day")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = job.cached(
            batch.groupBy(RECORD_KEY_COLUMNS).agg(
                F.min("seq").alias("seq"), F.count("*").alias("copies")
            )
        )
        existing_keys = behavior_table.read(
            behavior_table.days_of(incoming), before=batch_id
        ).select(RECORD_KEY_COLUMNS)
        duplicate_keys = lookup_join(
            existing_keys, incoming, RECORD_KEY_COLUMNS, "left_semi"
        ).distinct()
        behavior_table.append(
            incoming.join(duplicate_keys, RECORD_KEY_COLUMNS, "left_anti"), batch_id
        )
        input_counts_table.append(
            incoming.groupBy(event_day).agg(F.sum("copies").alias("offered")), batch_id
        )

    job.load_once(lambda batch_id: behavior_table.append(logged, batch_id))
    job.process(
        BEHAVIOR.inspect(lines),
        well_formed(job, BEHAVIOR),
        route_late_events(job),
        merge_batch,
    )

    inserted_count = F.count_if(F.col("batch_id") != INITIAL_BATCH)
    return (
        union_by_name(
            drop_nulls(behavior_table.changes(), "ts").select(event_day, "batch_id"),
            input_counts_table.read(),
        )
        .groupBy("event_day")
        .agg(
            F.count_if(F.col("batch_id") == INITIAL_BATCH).alias("rows_before"),
            inserted_count.alias("inserted"),
            (F.coalesce(F.sum("offered"), F.lit(0)) - inserted_count).alias("skipped"),
            F.count("batch_id").alias("rows_after"),
        )
    )


def merge_behavior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw behavior lines into a copy of the behavior log, and return daily merge metrics."""
    job = Job.in_shared_folder(spark, "behavior_history")
    behavior_log = read_table(spark, data_dir, "behavior_log")
    return run_merge_behavior(job, behavior_log, stream_feed(spark, data_dir, BEHAVIOR))
