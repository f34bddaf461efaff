"""Model-based abuse scores for accounts and anomaly scores for individual logins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import (
    HOUR,
    floor_div,
    hour_of_day,
    period_number,
    seconds_between,
    shift_timestamp,
)
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.operators.learning import predict_probability
from shopsignal.operators.ordering import with_previous
from shopsignal.plans.accounts.rules import is_failed_login
from shopsignal.plans.marketing.click_cap import SHOP_UTC_OFFSET, read_clicks
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize

HOLDOUT_MODULUS = 5
NIGHT_END_HOUR = 7

HOURS_PER_BUCKET = 3
LOGIN_INTERVAL_LOG_BASE = 4
# Pseudo-count used to smooth each account's distribution toward the global one.
PRIOR_LOGINS = 5


def _build_click_features(clicks: DataFrame) -> DataFrame:
    is_night = hour_of_day(shift_timestamp("ts", SHOP_UTC_OFFSET)) < NIGHT_END_HOUR
    hourly_clicks = clicks.groupBy(
        "user_id", "ad_id", period_number("ts", HOUR).alias("hour")
    ).agg(F.count("*").alias("clicks"), F.count_if(is_night).alias("night_clicks"))
    clicks_by_ad = hourly_clicks.groupBy("user_id", "ad_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("night_clicks").alias("night_clicks"),
        F.max("clicks").alias("peak"),
    )
    return clicks_by_ad.groupBy("user_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("night_clicks").alias("night_clicks"),
        F.count("ad_id").alias("ads"),
        F.max("clicks").alias("top_ad_clicks"),
        F.max("peak").alias("peak_hour_clicks"),
    )


def _build_login_features(logins: DataFrame) -> DataFrame:
    ip_usage = logins.groupBy("user_id", "ip").agg(
        F.count("*").alias("logins"), F.count_if(is_failed_login()).alias("failures")
    )
    has_success = F.col("logins") > F.col("failures")
    users_per_ip = ip_usage.groupBy("ip").agg(F.count_if(has_success).alias("crowd"))
    # A few accounts on one IP suggest a household and very many suggest a gateway; fraud rings fall in between.
    size_buckets = {
        "own_addresses": (1, 1),
        "household_addresses": (2, 4),
        "crowded_addresses": (5, 50),
    }
    return (
        lookup_join(ip_usage, users_per_ip, ["ip"], "left")
        .groupBy("user_id")
        .agg(
            F.sum("logins").alias("logins"),
            F.sum("failures").alias("failures"),
            F.count("ip").alias("addresses"),
            *(
                F.count_if(has_success & F.col("crowd").between(*bounds)).alias(name)
                for name, bounds in size_buckets.items()
            ),
        )
    )


def score_abuse(reviews: DataFrame, clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """Return each account's latest ``verdict``, whether it is ``held_out`` from training, and its abuse ``score``.

    The model uses only click and login features, so it also detects accounts that stay under the click cap.
    """
    labeled_reviews = keep_events(reviews, "verdict", "abusive", "clean")
    verdicts = labeled_reviews.groupBy("user_id").agg(
        F.max_by("verdict", "review_id").alias("verdict")
    )
    raw_features = union_by_name(
        _build_click_features(drop_nulls(clicks, "user_id")),
        _build_login_features(drop_nulls(logins, "user_id")),
    )
    feature_cols = raw_features.drop("user_id").columns
    accounts = materialize(
        union_by_name(raw_features, verdicts, reviews.select("user_id"))
        .groupBy("user_id")
        .agg(
            F.max("verdict").alias("verdict"),
            *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in feature_cols),
        )
        .withColumn("held_out", F.col("user_id") % HOLDOUT_MODULUS == 0)
    )
    training = drop_nulls(accounts, "verdict").filter(~F.col("held_out"))
    features = [F.log1p(name) for name in feature_cols]
    scored = predict_probability(
        training, accounts, features, F.col("verdict") == "abusive"
    )
    return scored.select("user_id", "verdict", "held_out", "score")


def abusive_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all accounts for abuse, training on analyst verdicts for 80% of the reviewed accounts."""
    reviews = read_table(spark, data_dir, "account_reviews")
    logins = read_table(spark, data_dir, "login_log")
    return score_abuse(reviews, read_clicks(spark, data_dir), logins)


def score_logins(logins: DataFrame) -> DataFrame:
    """Score how anomalous each login's time of day, IP and interval since the previous login are for its account.

    A feature's surprisal is ``-log2`` of its value's relative frequency in the account's *other* successful logins,
    smoothed toward the global frequency so short histories are scored like an average account. Failures are scored
    but excluded from the counts, so an attack cannot poison the baseline. ``score`` is the sum of the surprisals.
    """
    interval_seconds = F.greatest(seconds_between("previous.ts", "ts"), F.lit(1.0))
    features = {
        "hour": floor_div(hour_of_day("ts"), HOURS_PER_BUCKET),
        "address": F.coalesce("ip", F.lit("")),
        "pace": F.when(F.col("previous").isNull(), -1).otherwise(
            F.floor(F.log(float(LOGIN_INTERVAL_LOG_BASE), interval_seconds))
        ),
    }
    login_features = materialize(
        with_previous(logins, ["user_id"], ["ts"]).select(
            "seq",
            "user_id",
            F.coalesce(~is_failed_login(), F.lit(False)).cast("int").alias("teaches"),
            *(value.cast("string").alias(name) for name, value in features.items()),
        )
    )
    observations = login_features.unpivot(
        ["seq", "user_id", "teaches"], list(features), "trait", "value"
    )
    user_counts = observations.groupBy("user_id", "trait", "value").agg(
        F.sum("teaches").alias("own_hits")
    )
    global_counts = user_counts.groupBy("trait", "value").agg(
        F.sum("own_hits").alias("all_hits")
    )
    user_totals = login_features.groupBy("user_id").agg(
        F.sum("teaches").alias("own_logins")
    )
    model = lookup_join(
        lookup_join(user_counts, global_counts, ["trait", "value"]),
        user_totals,
        ["user_id"],
    )

    def leave_one_out(count_col: str) -> Column:
        return F.col(count_col) - F.col("teaches")

    prior = (leave_one_out("all_hits") + 1) / (
        logins.filter(~is_failed_login()).count() + 2
    )
    surprisal = -F.log2(
        (leave_one_out("own_hits") + PRIOR_LOGINS * prior)
        / (leave_one_out("own_logins") + PRIOR_LOGINS)
    )
    feature_scores = (
        F.max(F.when(F.col("trait") == name, surprisal)).alias(f"{name}_surprise")
        for name in features
    )
    joined = lookup_join(observations, model, ["user_id", "trait", "value"])
    return logins.join(
        joined.groupBy("seq").agg(*feature_scores, F.sum(surprisal).alias("score")),
        "seq",
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's anomaly score for its account, in bits, along with the three per-feature components."""
    return score_logins(
        drop_nulls(read_table(spark, data_dir, "login_log"), "user_id", "ts")
    )
