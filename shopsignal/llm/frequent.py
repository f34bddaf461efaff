"""Select the most frequent rows of a count table within a budget, without sorting the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.joins import broadcast_if_small
from shopsignal.storage import store


def select_most_frequent(
    counts: DataFrame, cost: Column, budget: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-``count`` rows of a stored table whose total ``cost`` fits within ``budget``, per group.

    Rows with equal counts are kept or dropped together. Only the distinct counts are sorted, and counts that sum
    to n have fewer than sqrt(2n) distinct values.
    """
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy(*per).orderBy(F.desc("count"))
    )
    cost_by_count = (
        counts.groupBy(*per, "count")
        .agg(F.sum(cost).alias("cost"))
        .withColumn("spent", cumulative_cost)
    )
    thresholds = (
        cost_by_count.filter(F.col("spent") <= budget)
        .groupBy(*per)
        .agg(F.min("count").alias("least"))
    )
    if not per:
        return counts.filter(F.col("count") >= thresholds.scalar())
    with_threshold = counts.join(broadcast_if_small(store(thresholds)), list(per))
    return with_threshold.filter(F.col("count") >= F.col("least")).select(
        counts.columns
    )
