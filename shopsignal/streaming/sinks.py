"""Write labelled results to a sink."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_labelled(
    df: DataFrame, label: str | None, sink: str = "console", **options: str
) -> StreamingQuery | None:
    """Write ``df`` to a Spark sink, with an optional label in column ``output``. Starts a query for streaming input."""
    labelled_df = df.select(F.lit(label).alias("output"), "*") if label else df
    if df.isStreaming:
        return labelled_df.writeStream.format(sink).options(**options).start()
    labelled_df.write.format(sink).options(**options).save()
    return None
