"""Assign arrival sequence numbers to lines from plain text files, which have none of their own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.sources.lines import LINE_SCHEMA, number_lines, read_unnumbered_lines
from shopsignal.sources.tables import stream_parquet
from shopsignal.streaming.job import Job


def stream_numbered_files(job: Job, path: str, name: str) -> DataFrame:
    """Return a stream of ``seq`` and ``line`` from existing and new text files at ``path``.

    Lines are numbered once and persisted to the job's ``inputs/<name>``, so ``seq`` is stable across restarts.
    """
    staging_table = job.log_table(f"inputs/{name}", LINE_SCHEMA)
    state_store = job.register(f"numbered_lines/{name}")

    def assign_sequence_numbers(batch_df: DataFrame, batch_id: int) -> None:
        first_seq = state_store.after(batch_id - 1).get("lines", 0)
        lines, line_count = number_lines(batch_df)
        staging_table.append(
            lines.withColumn("seq", F.col("seq") + first_seq), batch_id
        )
        state_store.save({"lines": first_seq + line_count}, batch_id)

    job.prepare(
        f"inputs/{name}",
        read_unnumbered_lines(job.spark, path, streaming=True),
        assign_sequence_numbers,
    )
    return stream_parquet(
        job.spark, f"{staging_table.folder.path}/batch_id=*", LINE_SCHEMA
    )
