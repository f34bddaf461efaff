"""Click-fraud rule that caps the clicks counted per user, ad and day."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, calendar_day
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.ranking import first_n_per_group
from shopsignal.operators.sequences import EVENT_ORDER
from shopsignal.sources.tables import read_table

SHOP_UTC_OFFSET = 8 * HOUR
WARNING_MESSAGE = "Click ad over {cap} times today."


@dataclass(frozen=True)
class ClickCap:
    """Keeps the first ``max_count`` clicks per user and ad, sorted by ``order``, and drops the rest.

    The count resets at midnight in the ``utc_offset`` time zone, unless ``reset`` is false.
    """

    max_count: int = 100
    utc_offset: timedelta = SHOP_UTC_OFFSET
    reset: bool = True
    order: tuple[str, ...] = EVENT_ORDER

    def __post_init__(self) -> None:
        if self.max_count < 0:
            raise ValueError(
                f"the click cap must not be negative, but is {self.max_count}"
            )

    @property
    def group(self) -> list[str]:
        """The grouping columns used to count clicks."""
        return ["user_id", "ad_id", "click_day"] if self.reset else ["user_id", "ad_id"]

    def dated(self, clicks: DataFrame) -> DataFrame:
        """Drop clicks with a null user, ad or timestamp, and add ``click_day``."""
        return drop_nulls(clicks, "user_id", "ad_id", "ts").withColumn(
            "click_day", calendar_day("ts", self.utc_offset)
        )

    def decisive(self, clicks: DataFrame) -> DataFrame:
        """Return each group's clicks within the cap plus the first one over it, with their ``click_number``."""
        return first_n_per_group(
            self.dated(clicks),
            self.group,
            self.order,
            self.max_count + 1,
            "click_number",
        )

    def passed(self, clicks: DataFrame) -> DataFrame:
        return self.passed_of(self.decisive(clicks))

    def passed_of(self, ranked_clicks: DataFrame) -> DataFrame:
        return ranked_clicks.filter(F.col("click_number") <= self.max_count)

    def warnings_of(self, ranked_clicks: DataFrame) -> DataFrame:
        """Return one warning per group over the cap: its first dropped click, with a ``msg`` column."""
        first_dropped = ranked_clicks.filter(
            F.col("click_number") == self.max_count + 1
        )
        return first_dropped.withColumn(
            "msg", F.lit(WARNING_MESSAGE.format(cap=self.max_count))
        )

    def group_sizes(self, clicks: DataFrame) -> DataFrame:
        """Count ``clicks`` per group, for metrics that do not depend on which clicks are kept."""
        return self.dated(clicks).groupBy(self.group).agg(F.count("*").alias("clicks"))

    def offences(self, clicks: DataFrame) -> DataFrame:
        """Return the groups that exceed the cap."""
        return self.group_sizes(clicks).filter(F.col("clicks") > self.max_count)


DAILY_CAP = ClickCap()


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")
