"""Risk reports for analysts investigating accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.time import calendar_day
from shopsignal.operators.filters import keep_events, drop_nulls
from shopsignal.operators.graph import connected_components, shortest_paths
from shopsignal.operators.joins import lookup_join, union_by_name
from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.plans.accounts.rules import (
    burst_alerts,
    detect_consecutive_failures,
    is_failed_login,
    filter_valid_logins,
)
from shopsignal.plans.behavior import BUY
from shopsignal.plans.marketing.click_cap import DAILY_CAP, read_clicks
from shopsignal.sources.tables import read_table
from shopsignal.storage import materialize


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with a login alert or click warning, including failed login and purchase counts."""
    logins = filter_valid_logins(read_table(spark, data_dir, "login_log"))
    purchases = drop_nulls(
        keep_events(read_table(spark, data_dir, "behavior_log"), "behavior", BUY),
        "user_id",
        "ts",
    )
    failures_by_ip = (
        logins.filter(is_failed_login())
        .groupBy("user_id", "ip")
        .agg(F.count("*").alias("failed_logins"))
    )
    risk_signals = union_by_name(
        failures_by_ip.select(
            "user_id",
            "failed_logins",
            F.col("ip").isNotNull().cast("int").alias("failed_from"),
        ),
        detect_consecutive_failures(logins).select(
            "user_id", F.lit(1).alias("login_alerts")
        ),
        DAILY_CAP.offences(read_clicks(spark, data_dir)).select(
            "user_id", F.lit(1).alias("click_warnings")
        ),
        purchases.select("user_id", F.lit(1).alias("buys")),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in risk_signals.drop("user_id").columns
    )
    return (
        risk_signals.groupBy("user_id")
        .agg(*totals)
        .filter(F.col("login_alerts") + F.col("click_warnings") > 0)
    )


def login_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three failed-login rules over the log and count alerts and distinct accounts per rule and day."""
    logins = filter_valid_logins(read_table(spark, data_dir, "login_log"))
    alerts_by_rule = {
        "burst": burst_alerts(logins),
        "pair_by_arrival": detect_consecutive_failures(logins, ARRIVAL_ORDER),
        "pair_by_event_time": detect_consecutive_failures(logins),
    }
    alerts = union_by_name(
        *(df.withColumn("rule", F.lit(rule)) for rule, df in alerts_by_rule.items())
    )
    return alerts.groupBy(calendar_day("last_fail_ts").alias("event_day"), "rule").agg(
        F.count("*").alias("alerts"), F.count_distinct("user_id").alias("accounts")
    )


def _read_ip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ``(user_id, ip)`` pairs from successful logins, with each IP's ``first_user`` and ``users``."""
    logins = drop_nulls(
        read_table(spark, data_dir, "login_log"), "user_id", "ip"
    ).filter(~is_failed_login())
    user_ips = logins.select("user_id", "ip").distinct()
    ip_stats = user_ips.groupBy("ip").agg(
        F.min("user_id").alias("first_user"), F.count("*").alias("users")
    )
    return lookup_join(user_ips, ip_stats, ["ip"])


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential fraud rings as connected components of accounts that share login IPs.

    Each user of an IP is linked only to that IP's lowest user ID, so a gateway adds one edge per user.
    """
    ip_usage = materialize(_read_ip_usage(spark, data_dir))
    components = connected_components(
        ip_usage.select("user_id", "first_user").toDF("source", "target")
    )
    # Attribute each IP to its lowest user ID so it is counted once per ring.
    users = ip_usage.groupBy("user_id").agg(
        F.count_if(F.col("user_id") == F.col("first_user")).alias("addresses")
    )
    members = users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).withColumn("ring_id", F.coalesce("component", "user_id"))
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.sum("addresses").alias("ring_addresses")
    )
    return lookup_join(members, rings, ["ring_id"]).select(
        "user_id", "ring_id", "ring_size", "ring_addresses"
    )


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distance, in shared-IP hops, to the nearest account blacklisted for click fraud.

    The graph is bipartite (users and IPs), which avoids pairwise edges between the users of a gateway.
    """
    user_node = F.struct("user_id", F.lit(None).cast("string").alias("ip"))
    ip_node = F.struct(F.lit(None).cast("bigint").alias("user_id"), "ip")
    edge_pair = F.array(
        F.struct(user_node.alias("source"), ip_node.alias("target")),
        F.struct(ip_node.alias("source"), user_node.alias("target")),
    )
    edges = materialize(
        _read_ip_usage(spark, data_dir)
        .filter(F.col("users") > 1)
        .select(F.inline(edge_pair))
    )
    blacklisted = (
        DAILY_CAP.offences(read_clicks(spark, data_dir))
        .select(user_node.alias("node"))
        .distinct()
    )
    return drop_nulls(shortest_paths(edges, blacklisted), "node.user_id").select(
        "node.user_id",
        F.shiftright("distance", 1).alias("hops"),
        F.col("origin.user_id").alias("nearest_user_id"),
    )
