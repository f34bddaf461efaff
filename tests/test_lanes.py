"""Tests that partition sizes stay bounded as input grows and results are independent of the partition count."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, MINUTE
from shopsignal.operators import lanes
from shopsignal.operators.windows import (
    RANGE_ENDS,
    count_spans,
    distinct_spans,
    plan_lanes_by_time,
    sliding_windows,
    sum_ranges,
    window_distinct,
)
from shopsignal.plans.pages.rankings import PAGE_WINDOWS
from shopsignal.plans.pages.stragglers import hot_page_revisions
from shopsignal.plans.shoppers.recommendations import (
    GLOBAL_SCOPE_WEIGHT,
    GLOBAL_SCOPE,
    recommend,
)
from shopsignal.plans.trending.items import hot_items_by_visitors, rising_items
from shopsignal.session import default_settings
from tests.support import (
    assert_matches_definition,
    epoch_seconds_at,
    make_df,
    numbered,
    collect_sorted_rows,
    write_shop,
)

LANE_ROWS = 1000
WINDOWS = sliding_windows(HOUR, 5 * MINUTE)


@pytest.fixture
def tiny_lanes(monkeypatch):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", LANE_ROWS)


def _make_skewed_views(spark, count: int):
    """Generate one day of views in which every third row has the same user and item."""
    return spark.range(count, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, 0, pmod(xxhash64(id, 1), {count // 10})) as user_id",
        f"if(id % 3 = 0, 0, pmod(xxhash64(id, 2), {count // 10})) as item_id",
        "timestamp_seconds(pmod(xxhash64(id, 3), 86400)) as ts",
    )


def _max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("count", [3000, 12_000])
def test_partition_size_stays_bounded_as_input_grows(spark, tiny_lanes, count):
    views = _make_skewed_views(spark, count)
    assert (
        _max_partition_size(
            distinct_spans(views, "user_id", ["item_id"], WINDOWS, "visitors")
        )
        <= 1.5 * LANE_ROWS
    )
    assert (
        _max_partition_size(count_spans(views, ["item_id"], WINDOWS, "views"))
        <= 1.5 * LANE_ROWS
    )


def test_distinct_spans_aggregates_only_within_lanes(spark, capsys):
    distinct_spans(
        _make_skewed_views(spark, 100), "user_id", ["item_id"], WINDOWS, "visitors"
    ).explain()
    plan = capsys.readouterr().out
    assert "ENSURE_REQUIREMENTS" not in plan
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_window_distinct_counts_user_once_across_lanes(spark, tiny_lanes):
    views = _make_skewed_views(spark, 6000)
    windows = views.groupBy(F.window("ts", "1 hour", "5 minutes"), "item_id")
    expected = collect_sorted_rows(
        windows.agg(F.count_distinct("user_id").alias("users")),
        "window.end",
        "item_id",
        "users",
    )
    assert (
        collect_sorted_rows(window_distinct(views, "user_id", WINDOWS, ["item_id"]))
        == expected
    )


@pytest.mark.parametrize("lane_rows", [LANE_ROWS, lanes.ROWS_PER_LANE])
def test_split_hot_keys_repartitions_only_non_hot_keys(spark, monkeypatch, lane_rows):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", lane_rows)
    views = _make_skewed_views(spark, 12_000)
    non_hot_df, hot_df, _ = lanes.split_hot_keys(views, ["item_id"], 1)
    assert collect_sorted_rows(
        non_hot_df.drop(lanes.LANE).unionByName(hot_df)
    ) == collect_sorted_rows(views)
    assert _max_partition_size(non_hot_df) <= 1.5 * lane_rows
    assert 4000 <= hot_df.count() < 4100


@pytest.mark.parametrize("reloads", [1, 100], ids=["hot null key", "ordinary null key"])
def test_distinct_counts_keep_null_keys_and_skip_null_values_and_timestamps(
    spark, reloads
):
    rows = [
        (None, 1, 0),
        (None, 1, 0),
        (None, 2, 1),
        (5, None, 0),
        (5, 1, None),
        (5, 1, 2),
        *[(9, 1, 0)] * reloads,
    ]
    views = make_df(spark, rows, "item_id bigint, user_id bigint, ts timestamp")
    for distinct_col, expected in (
        ("user_id", [(None, 2), (5, 1), (9, 1)]),
        ("ts", [(None, 2), (5, 2), (9, 1)]),
    ):
        assert (
            collect_sorted_rows(
                window_distinct(views, distinct_col, keys=["item_id"]),
                "item_id",
                "members",
            )
            == expected
        )


@pytest.mark.parametrize("query", [hot_items_by_visitors, rising_items])
def test_item_rankings_match_reference_with_skew_nulls_and_duplicates(
    spark, tiny_lanes, tmp_path, query
):
    # Synthetic views around the epoch, where running sums reset. Includes nulls, duplicates and a hot key (item 0).
    rng = random.Random(0)
    users = [None, *range(30)]
    items = [None, *[0] * 20, *range(1, 100)]
    timestamps = [
        None,
        *range(-epoch_seconds_at(20_000), -epoch_seconds_at(-20_000), 150),
    ]
    rows = [
        (rng.choice(users), rng.choice(items), None, "pv", rng.choice(timestamps))
        for _ in range(1500)
    ]
    shop = write_shop(tmp_path, behavior_log=numbered(rows + rows[:300]))
    assert_matches_definition(query(spark, shop), query.__name__, shop)


def test_hot_item_with_single_viewer_is_ranked_in_all_its_windows(
    spark, tiny_lanes, tmp_path
):
    # Two synthetic bursts of reloads, 55 minutes apart, give the item a constant visitor count across 23 windows.
    shop = write_shop(
        tmp_path,
        behavior_log=numbered(
            [(1, 7, None, "pv", -300), (1, 7, None, "pv", 3000)] * 100
        ),
    )
    assert collect_sorted_rows(hot_items_by_visitors(spark, shop)) == [
        (300 * n, 1, 7, 1) for n in range(23)
    ]


def test_salting_spreads_hot_key_across_partitions(spark):
    hot_key_views = _make_skewed_views(spark, 6000).filter(
        "user_id = 0 and item_id = 0"
    )
    assert (
        _max_partition_size(
            lanes.salt_into_lanes(hot_key_views, ["user_id", "item_id"], 16)
        )
        < hot_key_views.count() / 2
    )


def test_lookup_spreads_hot_key_without_extra_shuffle(spark, tiny_lanes, capsys):
    views = _make_skewed_views(spark, 12_000)
    counts = views.groupBy("item_id").count().localCheckpoint()
    is_hot = lanes.is_hot_key(counts, ["item_id"], F.col("count"))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = lanes.lookup_in_lanes(
            views, counts, ["item_id"], is_hot, lanes.estimate_lane_count(views)
        )
        assert joined.count() == 12_000
        assert _max_partition_size(joined) <= 1.5 * LANE_ROWS
        joined.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_time_partitioning_colocates_spans_and_splits_busy_hours(spark, tiny_lanes):
    requests = spark.range(12_000, numPartitions=8).selectExpr(
        "id as url",
        "timestamp_seconds(pmod(xxhash64(id), if(id % 3 = 0, 3600, 7 * 86400))) as ts",
        "1 as hits",
    )
    lane_count, lane_expr = plan_lanes_by_time(
        requests, ["url"], PAGE_WINDOWS, RANGE_ENDS
    )
    spans = sum_ranges(
        PAGE_WINDOWS.ranges(requests), ["url"], ["hits"], lane_count, lane_expr
    )
    assert _max_partition_size(spans) <= 1.5 * LANE_ROWS
    quiet_hour = spans.filter(F.col("first_window").between(50_000, 50_720))
    assert 1 <= quiet_hour.select(lanes.LANE).distinct().count() <= 2


def test_page_revisions_match_reference_across_lanes_on_edge_cases(
    spark, tiny_lanes, tmp_path
):
    # Synthetic out-of-order requests with nulls and duplicates. Those around the epoch span a running-sum reset.
    rng = random.Random(0)
    methods = ["GET"] * 8 + ["get", None]
    urls = ["/", "/", "", "/É", None, *(f"/item/{n}" for n in range(12))]
    rows = [
        (
            None,
            "-",
            start + second - rng.choice([0, 0, 3, 40, 700]),
            rng.choice(methods),
            rng.choice(urls),
        )
        for start in (-epoch_seconds_at(900), 0)
        for second in range(0, 1800, 2)
    ]
    log = numbered([(None, "-", None, "GET", "/"), *rows, *rows[-200:]])
    shop = write_shop(tmp_path, access_log=log)
    assert_matches_definition(
        hot_page_revisions(spark, shop), "hot_page_revisions", shop
    )


def _reference_recommendations(events) -> list[tuple]:
    user_items = defaultdict(lambda: defaultdict(set))
    category_votes = defaultdict(Counter)
    for user, item, category in events:
        user_items[user][item] |= {category} - {None}
    for items in user_items.values():
        for item, categories in items.items():
            category_votes[item][min(categories, default=None)] += 1
    popularity_by_scope = defaultdict(dict)
    for item, counts in sorted(
        category_votes.items(), key=lambda entry: (-entry[1].total(), entry[0])
    ):
        categories = sorted(
            counts.keys() - {None}, key=lambda category: (-counts[category], category)
        )
        for scope in [GLOBAL_SCOPE, *categories[:1]]:
            popularity_by_scope[scope][item] = counts.total()
    recommendations = []
    for user, items in user_items.items():
        scores = Counter()
        for scope, popularity in popularity_by_scope.items():
            if seen_count := len(items.keys() & popularity.keys()):
                affinity = seen_count * (
                    GLOBAL_SCOPE_WEIGHT if scope == GLOBAL_SCOPE else 1.0
                )
                for item in list(popularity)[: seen_count + 10]:
                    scores[item] += affinity * (
                        popularity[item] / sum(popularity.values())
                    )
        ranked = sorted(
            scores.keys() - items.keys(), key=lambda item: (-scores[item], item)
        )
        recommendations += [
            (user, rank, item) for rank, item in enumerate(ranked[:10], start=1)
        ]
    return recommendations


def test_recommendation_partitions_stay_bounded_with_user_and_item_skew(
    spark, tiny_lanes
):
    rng = random.Random(0)
    pairs = [
        (user, int(200 * rng.random() ** 3)) for user in range(1, 500) for _ in range(4)
    ]
    crawler_pairs = [(0, item) for item in range(150)]
    events = [
        (user, item, rng.choice([item % 3, item % 3, item % 2, None]))
        for user, item in pairs + crawler_pairs
    ]
    recommended = recommend(
        make_df(spark, events, "user_id bigint, item_id bigint, category_id bigint")
    )
    assert collect_sorted_rows(recommended) == sorted(
        _reference_recommendations(events)
    )
    assert _max_partition_size(recommended) <= LANE_ROWS
