"""Row filters that support predicate pushdown into Parquet scans."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_events(events: DataFrame, column: str, *values: str) -> DataFrame:
    """Return the events whose ``column`` exactly matches one of ``values``."""
    return events.filter(F.col(column).isin(*values))


def drop_events(events: DataFrame, column: str, *values: str) -> DataFrame:
    """Drop the events whose ``column`` is null or matches one of ``values``."""
    return events.filter(~F.col(column).isin(*values))


def drop_nulls(events: DataFrame, *columns: str) -> DataFrame:
    """Drop the events that have a null in any of ``columns``."""
    return events.filter(
        reduce(operator.and_, (F.col(column).isNotNull() for column in columns))
    )
