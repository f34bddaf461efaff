"""Tests that models are accurate on held-out data and that it never leaks into training."""

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.functions.time import calendar_day
from shopsignal.operators.filters import drop_nulls
from shopsignal.plans.accounts.scoring import (
    abusive_account_scores,
    login_anomaly_scores,
    score_abuse,
    score_logins,
)
from shopsignal.plans.shoppers.models import (
    purchase_propensity,
    score_next_day_purchases,
    shopper_segments,
)
from shopsignal.plans.shoppers.recommendations import (
    find_similar_items,
    item_recommendations,
    similar_items,
)
from shopsignal.plans.traffic.forecast import forecast_last_day, traffic_forecast
from shopsignal.sources.tables import SCHEMAS, read_table
from tests.support import (
    run_reference_sql,
    make_df,
    numbered,
    collect_sorted_rows,
    run_sql,
    write_shop,
)


def area_under_curve(scored) -> float:
    positives, negatives = (
        np.array([score for score, label in scored if label is target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives)) + 1) / 2


def test_purchase_propensity_scores_all_users_seen_before_last_day(spark, any_shop):
    expected = run_reference_sql(any_shop, "last_day_buyers")
    scored = collect_sorted_rows(purchase_propensity(spark, any_shop))
    assert [(user, bought) for user, _, bought in scored] == expected
    assert all(0 <= score <= 1 for _, score, _ in scored)


def test_purchase_propensity_predicts_held_out_day_without_leakage(spark, sample_shop):
    scored = collect_sorted_rows(purchase_propensity(spark, sample_shop))
    assert area_under_curve([row[1:] for row in scored]) >= 0.7
    assert 0.5 <= sum(row[1] for row in scored) / sum(row[2] for row in scored) <= 2

    events = drop_nulls(read_table(spark, sample_shop, "behavior_log"), "user_id", "ts")
    last_day = events.agg(F.max(calendar_day("ts"))).first()[0]
    relabeled = events.withColumn(
        "behavior",
        F.when(calendar_day("ts") == last_day, "buy").otherwise(F.col("behavior")),
    )
    assert [
        row[1] for row in collect_sorted_rows(score_next_day_purchases(relabeled))
    ] == pytest.approx([row[1] for row in scored])


def test_abuse_scores_cover_every_account(spark, any_shop):
    expected = run_reference_sql(any_shop, "account_verdicts")
    scored = collect_sorted_rows(abusive_account_scores(spark, any_shop))
    assert [row[:3] for row in scored] == expected
    assert all(0 <= row[3] <= 1 for row in scored)


def test_abuse_scores_predict_held_out_labels_without_leakage(spark, sample_shop):
    tables = ("account_reviews", "ad_click_log", "login_log")
    reviews, clicks, logins = (read_table(spark, sample_shop, name) for name in tables)
    scored = collect_sorted_rows(score_abuse(reviews, clicks, logins))
    held_out = [
        (score, verdict == "abusive")
        for _, verdict, is_held_out, score in scored
        if is_held_out and verdict
    ]
    assert area_under_curve(held_out) >= 0.8

    relabeled = reviews.withColumn(
        "verdict",
        F.when(F.col("user_id") % 5 == 0, "abusive").otherwise(F.col("verdict")),
    )
    assert [
        row[3] for row in collect_sorted_rows(score_abuse(relabeled, clicks, logins))
    ] == pytest.approx([row[3] for row in scored])


def test_traffic_forecast_covers_each_hour_of_the_last_day(spark, any_shop):
    last_day_views_sql = """
        select count(*) from behavior_log where behavior = 'pv' and ts is not null
        group by ts::date order by ts::date desc limit 1
    """
    expected = run_sql(any_shop, last_day_views_sql)
    hourly_rows = collect_sorted_rows(traffic_forecast(spark, any_shop))
    assert len(hourly_rows) == 24 * len(expected)
    assert sum(row[1] for row in hourly_rows) == sum(row[0] for row in expected)
    assert all(0 <= row[2] < math.inf for row in hourly_rows)


def test_traffic_forecast_error_is_within_tolerance(spark, sample_shop):
    hourly_rows = collect_sorted_rows(traffic_forecast(spark, sample_shop))
    assert sum(
        abs(views - forecast) for _, views, forecast in hourly_rows
    ) <= 0.3 * sum(row[1] for row in hourly_rows)


def test_traffic_forecast_ignores_spikes_stale_timestamps_and_held_out_day(spark):
    baseline = [day * 86_400 + 7200 for day in range(-5, 0)] * 400
    spike = [-86_400 + 7200] * 5000
    stale = [day * 86_400 for day in range(-30, -10)]
    held_out = [7200] * 3
    views = make_df(
        spark, [(ts,) for ts in baseline + spike + stale + held_out], "ts timestamp"
    )
    nonzero_hours = [
        row for row in collect_sorted_rows(forecast_last_day(views)) if row[1] or row[2]
    ]
    assert nonzero_hours == [(10_800, 3, pytest.approx(400, rel=0.1))]


def test_shopper_segments_have_low_within_cluster_variance(spark, sample_shop):
    users = np.array(
        [row[1:] for row in collect_sorted_rows(shopper_segments(spark, sample_shop))]
    )
    features = np.log1p(users[:, :4])
    segments = users[:, 4]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.32 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_shopper_segments_count_actions_per_user(spark, any_shop):
    count_exprs = ", ".join(
        f"count(*) filter (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    )
    per_user_sql = f"select user_id, {count_exprs} from behavior_log where user_id is not null group by 1 order by 1"
    assert [
        row[:5] for row in collect_sorted_rows(shopper_segments(spark, any_shop))
    ] == run_sql(any_shop, per_user_sql)


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_distinct_shopper_profiles_get_separate_segments_up_to_limit(
    spark, tmp_path, kinds
):
    views = [
        (user, 1, 1, "pv", None)
        for user in range(3 * kinds)
        for _ in range(1 + user % kinds)
    ]
    users = collect_sorted_rows(
        shopper_segments(spark, write_shop(tmp_path, behavior_log=numbered(views))),
        "views",
        "segment",
    )
    assert len(set(users)) == kinds
    assert len({segment for _, segment in users}) == min(kinds, 5)


def _items_by_user(shop: str):
    """Return each user's items, split into training (before the last day) and held-out (last day) sets."""
    train = defaultdict(set)
    held_out = defaultdict(set)
    events_sql = """
        select user_id, item_id, ts::date = max(ts::date) over () from behavior_log
        where user_id is not null and item_id is not null and ts is not null
    """
    for user, item, on_last_day in run_sql(shop, events_sql):
        (held_out if on_last_day else train)[user].add(item)
    return train, held_out


def test_recommends_up_to_ten_unseen_items_per_user(spark, any_shop):
    seen_items, _ = _items_by_user(any_shop)
    catalogue = set().union(*seen_items.values())
    recommendations = defaultdict(list)
    for user, rank, item in collect_sorted_rows(item_recommendations(spark, any_shop)):
        recommendations[user].append(item)
        assert rank == len(recommendations[user])
    assert set(recommendations) <= set(seen_items)
    for user, items in seen_items.items():
        assert (
            len(recommendations[user])
            == len(set(recommendations[user]) & catalogue - items)
            == min(10, len(catalogue) - len(items))
        )


def test_recommendations_outperform_popularity_baseline(spark, sample_shop):
    seen_items, held_out_items = _items_by_user(sample_shop)
    user_counts = Counter(item for items in seen_items.values() for item in items)
    popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))
    baseline_hits = sum(
        len(
            held_out_items[user].intersection(
                islice((item for item in popular_items if item not in items), 10)
            )
        )
        for user, items in seen_items.items()
    )
    hits = sum(
        item in held_out_items[user]
        for user, _, item in collect_sorted_rows(
            item_recommendations(spark, sample_shop)
        )
    )
    assert hits >= 1.5 * baseline_hits


def test_items_with_enough_viewers_get_up_to_five_similar_items(spark, any_shop):
    eligible_items_sql = """
        select item_id from behavior_log where behavior = 'pv' and item_id is not null
        group by 1 having count(distinct user_id) >= 20
    """
    eligible_items = {row[0] for row in run_sql(any_shop, eligible_items_sql)}
    neighbors = defaultdict(list)
    for item, _, neighbor_id, similarity in collect_sorted_rows(
        similar_items(spark, any_shop)
    ):
        neighbors[item].append((similarity, neighbor_id))
    assert set(neighbors) <= eligible_items
    for item in eligible_items:
        similarities = [pair[0] for pair in neighbors[item]]
        neighbor_ids = [pair[1] for pair in neighbors[item]]
        assert (
            len(neighbor_ids)
            == len(set(neighbor_ids) & eligible_items - {item})
            == min(5, len(eligible_items) - 1)
        )
        assert similarities == sorted(similarities, reverse=True)


def test_similar_items_fall_back_to_popularity_without_cooccurrences(spark):
    viewers = {1: [1], 2: [1], 3: [2, 3], 4: [4]}
    views = numbered(
        [
            (user, item, None, "pv", None)
            for item, users in viewers.items()
            for user in users
        ]
    )
    similar = find_similar_items(
        make_df(spark, views, SCHEMAS["behavior_log"]), count=1, min_viewers=1
    )
    assert collect_sorted_rows(similar) == [
        (1, 1, 2, 1.0),
        (2, 1, 1, 1.0),
        (3, 1, 1, 0.0),
        (4, 1, 3, 0.0),
    ]


def test_similar_items_share_held_out_categories(spark, sample_shop):
    categories = dict(
        run_sql(
            sample_shop,
            "select item_id, mode(category_id) from behavior_log group by 1",
        )
    )
    pairs = collect_sorted_rows(
        similar_items(spark, sample_shop), "item_id", "similar_item_id"
    )
    assert (
        np.mean(
            [categories[item] == categories[neighbor_id] for item, neighbor_id in pairs]
        )
        >= 0.8
    )


def test_every_login_gets_a_finite_anomaly_score(spark, any_shop):
    scored = collect_sorted_rows(login_anomaly_scores(spark, any_shop), "seq", "score")
    expected = run_sql(
        any_shop,
        "select seq from login_log where user_id is not null and ts is not null order by 1",
    )
    assert [row[:1] for row in scored] == expected
    assert all(0 <= score < math.inf for _, score in scored)


def test_attack_logins_score_higher_even_when_they_outnumber_normal_logins(spark):
    normal_logins = [
        (user, f"10.0.0.{user}", "success", day * 86_400 + 36_000)
        for user in range(10)
        for day in range(20)
    ]
    attack = [(1, "10.9.9.9", "fail", 1000 + second) for second in range(200)] + [
        (1, "10.9.9.9", "success", 1200)
    ]
    scores = collect_sorted_rows(
        score_logins(
            make_df(spark, numbered(normal_logins + attack), SCHEMAS["login_log"])
        ),
        "ip",
        "score",
    )
    max_normal_score = max(score for ip, score in scores if ip != "10.9.9.9")
    assert all(score > max_normal_score for ip, score in scores if ip == "10.9.9.9")
