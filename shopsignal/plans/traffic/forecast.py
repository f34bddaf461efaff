"""Next-day page view forecasting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import (
    DAY,
    HOUR,
    hour_of_day,
    period_boundary,
    period_number,
)
from shopsignal.plans.behavior import read_views
from shopsignal.storage import materialize

HOURS = list(range(24))
# Days below this fraction of a typical day's views are excluded as stale-clock artifacts or outages.
FULL_DAY_SHARE = 0.25
# An hour's views are clipped to this many standard deviations of Poisson noise around its median.
CLIP_DEVIATIONS = 6
HALF_LIFE_DAYS = 14


def forecast_last_day(views: DataFrame) -> DataFrame:
    """Return the actual ``views`` for each hour of the last UTC day, with a ``forecast`` based on earlier days.

    The forecast for an hour is its recency-weighted mean over the earlier full days. Values are first
    clipped to a band around their median, so outliers such as flash sales do not distort the forecast.
    """
    hourly_counts = views.groupBy(
        period_number("ts", DAY).alias("day"), hour_of_day("ts").alias("hour")
    ).count()
    daily_counts = materialize(
        hourly_counts.groupBy("day").agg(
            F.sum("count").alias("day_views"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "views_by_hour"
            ),
        )
    )
    last_day = daily_counts.agg(F.max("day")).scalar()
    prior_days = daily_counts.withColumn("age", last_day - F.col("day")).filter(
        F.col("age") > 0
    )
    # Weight the median by sqrt(views) so that neither many low-traffic days nor a single spike dominates it.
    baseline_views = prior_days.agg(
        F.percentile("day_views", 0.5, F.ceil(F.sqrt("day_views")))
    ).scalar()
    history = _explode_hours(
        prior_days.filter(F.col("day_views") >= FULL_DAY_SHARE * baseline_views)
    )

    median = F.col("median")
    clip_margin = CLIP_DEVIATIONS * F.sqrt(median + 1)
    clipped = F.least(F.greatest("views", median - clip_margin), median + clip_margin)
    weight = 1 / (1 + F.col("age") / HALF_LIFE_DAYS)
    forecasts = (
        history.withColumn("median", F.median("views").over(Window.partitionBy("hour")))
        .groupBy("hour")
        .agg((F.sum(clipped * weight) / F.sum(weight)).alias("forecast"))
    )
    return (
        _explode_hours(daily_counts.filter(F.col("day") == last_day))
        .join(forecasts, "hour", "left")
        .select(
            period_boundary(F.col("day") * len(HOURS) + F.col("hour") + 1, HOUR).alias(
                "window_end"
            ),
            "views",
            F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        )
    )


def _explode_hours(daily_counts: DataFrame) -> DataFrame:
    hours = daily_counts.withColumn("hour", F.explode(F.lit(HOURS)))
    return hours.withColumn(
        "views", F.coalesce(F.col("views_by_hour")[F.col("hour")], F.lit(0))
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly page views for the last logged day from the days before it."""
    return forecast_last_day(read_views(spark, data_dir))
