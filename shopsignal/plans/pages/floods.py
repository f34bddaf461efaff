"""Request flood detection by IP address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import MINUTE, period_end
from shopsignal.operators.filters import drop_nulls
from shopsignal.sources.tables import stream_table
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.intake import route_late_events
from shopsignal.streaming.job import Job

FLOOD_MIN_REQUESTS = 30
FLOOD_SCHEMA = "window_end timestamp, ip string, requests bigint, urls bigint"


def run_request_floods(
    job: Job, requests: DataFrame, threshold: int = FLOOD_MIN_REQUESTS
) -> DataFrame:
    """Flag IP addresses with at least ``threshold`` requests in a one-minute tumbling window. Writes to ``floods``."""
    floods_table = job.keyed_table(
        "floods", FLOOD_SCHEMA, ["window_end", "ip"], dated_by="window_end"
    )
    history = EventHistory(
        job, "url_counts", DependencyWindow(["ip"]), time="window_end"
    )

    def detect_floods(batch: DataFrame, batch_id: int) -> None:
        url_counts = batch.groupBy(
            period_end("ts", MINUTE).alias("window_end"), "ip", "url"
        ).count()
        refresh = history.add(url_counts, batch_id)
        window_counts = refresh.events.groupBy("window_end", "ip").agg(
            F.sum("count").alias("requests"), F.count_distinct("url").alias("urls")
        )
        refresh.publish(
            floods_table, window_counts.filter(F.col("requests") >= threshold)
        )

    job.process(
        drop_nulls(requests, "ip", "ts").select("seq", "ip", "url", "ts"),
        route_late_events(job),
        detect_floods,
    )
    return floods_table.read()


def stream_request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IP addresses in the access log with 30 or more requests in a one-minute window."""
    job = Job.in_shared_folder(spark, "request_floods")
    return run_request_floods(job, stream_table(spark, data_dir, "access_log"))
