"""Daily KPIs for the shop."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import calendar_day
from shopsignal.operators.filters import drop_nulls
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.accounts.rules import is_failed_login
from shopsignal.plans.behavior import VIEW, has_behavior
from shopsignal.plans.payments.orders import is_paid_in_time, read_milestones
from shopsignal.sources.tables import read_table


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per UTC day with traffic, marketing, login and order metrics."""

    def read_log(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def group_by_day(df: DataFrame, time_col: str = "ts") -> GroupedData:
        return drop_nulls(df, time_col).groupBy(
            calendar_day(time_col).alias("event_day")
        )

    row_count = F.count("*")
    user_count = F.count_distinct("user_id")
    source_metrics = union_by_name(
        group_by_day(read_log("behavior_log").filter(has_behavior(VIEW))).agg(
            row_count.alias("views"), user_count.alias("visitors")
        ),
        group_by_day(read_log("ad_click_log")).agg(row_count.alias("ad_clicks")),
        group_by_day(read_log("marketing_log").filter(has_behavior("install"))).agg(
            user_count.alias("installs")
        ),
        group_by_day(read_log("login_log").filter(is_failed_login())).agg(
            row_count.alias("failed_logins")
        ),
        group_by_day(read_milestones(spark, data_dir), "create_ts").agg(
            row_count.alias("orders_created"),
            F.count_if(~is_paid_in_time()).alias("orders_timed_out"),
        ),
    )
    metric_cols = source_metrics.drop("event_day").columns
    daily_metrics = source_metrics.groupBy("event_day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols)
    )
    return daily_metrics.filter(F.greatest(*metric_cols) > 0)
