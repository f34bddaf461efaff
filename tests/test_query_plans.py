"""Tests for the physical plan properties that queries need to scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from shopsignal.functions.time import SECOND
from shopsignal.operators.bursts import detect_failure_bursts
from shopsignal.operators.joins import interval_join, lookup_join
from shopsignal.plans.ingestion.quality import feed_disorder_profile
from shopsignal.plans.marketing.ads import (
    approx_ad_audience_overlap,
    top_ads_by_province,
)
from shopsignal.plans.marketing.click_cap import DAILY_CAP, read_clicks
from shopsignal.plans.pages.stragglers import hot_page_revisions
from shopsignal.plans.payments.orders import open_order_backlog
from shopsignal.plans.payments.reconciliation import unmatched_payments
from shopsignal.plans.traffic.reports import rolling_day_visitors
from shopsignal.plans.trending.items import hot_items_by_visitors, rising_items
from shopsignal.session import default_settings
from shopsignal.streaming.history import DependencyWindow
from shopsignal.streaming.job import Job
from tests.support import make_df, collect_sorted_rows

LOW_THRESHOLD_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        approx_ad_audience_overlap,
        feed_disorder_profile,
        hot_page_revisions,
        open_order_backlog,
        rising_items,
        rolling_day_visitors,
        unmatched_payments,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample_shop, plan_of, query
):
    plan = plan_of(query(spark, sample_shop))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "Python", "Pandas")
        if node in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_shop, plan_of):
    plan = plan_of(rising_items(spark, sample_shop), "formatted")
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan


@pytest.mark.parametrize("query", [hot_items_by_visitors, rising_items])
def test_non_hot_item_views_are_shuffled_once_before_ranking(
    spark, sample_shop, plan_of, query
):
    plan = plan_of(query(spark, sample_shop))
    assert plan.rpartition("WindowGroupLimit")[2].count("Exchange") == 1
    assert "Generate" not in plan.rpartition("Exchange")[2]


def test_page_rankings_are_limited_and_compared_after_one_shuffle(
    spark, sample_shop, plan_of
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        plan_of(hot_page_revisions(spark, sample_shop), "formatted"),
    )
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\b(ranking|window_end)#", columns)
            ]
        )
        == 1
    )


def test_click_cap_applies_partial_limit_before_shuffle(spark, sample_shop, plan_of):
    assert "100, Partial" in plan_of(top_ads_by_province(spark, sample_shop))
    assert "101, Partial" in plan_of(
        DAILY_CAP.decisive(read_clicks(spark, sample_shop))
    )


def test_refresh_pushes_time_range_filters_down_to_published_table_scan(
    spark, tmp_path, plan_of
):
    schema = "seq bigint, key bigint, ts timestamp"
    table = Job(spark, str(tmp_path)).keyed_table(
        "results", schema, ["seq"], dated_by="ts"
    )
    for batch_id in range(2):
        table.append(make_df(spark, [(batch_id, 1, 600 * batch_id)], schema), batch_id)
    affected, _ = DependencyWindow(["key"], ahead=SECOND).around(
        make_df(spark, [(9, 1, 601)], schema), "ts"
    )
    published = affected.read(table, before=2)
    assert collect_sorted_rows(published) == [(1, 1, 600)]
    assert "GreaterThanOrEqual(ts," in plan_of(published, "formatted")


def test_month_of_failures_is_not_shuffled_to_one_partition(spark, plan_of):
    seconds = 30 * 86_400
    attack = spark.range(1, seconds + 1).selectExpr(
        "id % 1 as user_id", "id as seq", "timestamp_seconds(id) as ts"
    )
    bursts = detect_failure_bursts(attack, "user_id", F.col("seq") > 0)
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", plan_of(bursts, "formatted")
    )
    failure_shuffle_keys = [
        keys
        for columns, keys in exchanges
        if re.search(r"\b(instants|times|at)#", columns)
    ]
    assert failure_shuffle_keys and all(
        re.search(r"\bat#|block|place|_grouping", keys) for keys in failure_shuffle_keys
    )
    grouped_bursts = bursts.groupBy(
        F.unix_seconds("first_fail_ts") % 3,
        F.unix_seconds("last_fail_ts") % 3,
        "failures",
    )
    assert collect_sorted_rows(grouped_bursts.count()) == [(1, 0, 3, seconds // 3)]


def _make_skewed_events(spark):
    return spark.range(0, 60_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )


def test_lookup_join_uses_skew_join_for_hot_key(spark, plan_of):
    with default_settings(spark, LOW_THRESHOLD_SKEW_CONF):
        joined = lookup_join(
            _make_skewed_events(spark),
            _make_skewed_events(spark).groupBy("key").count(),
            ["key"],
        )
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)


def test_interval_join_uses_skew_join_for_duplicate_timestamps(spark, plan_of):
    with default_settings(spark, LOW_THRESHOLD_SKEW_CONF):
        right_df = spark.range(100).select(
            F.col("id").alias("key"), F.timestamp_seconds("id").alias("ts")
        )
        joined = interval_join(
            _make_skewed_events(spark), right_df, "key", SECOND, SECOND
        )
        assert len(joined.collect()) == 60_000 + 98
        assert "skew=true" in plan_of(joined)
