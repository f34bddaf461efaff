"""Test that approximate results stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from shopsignal.operators.sketches import BloomTable
from shopsignal.plans.marketing.ads import approx_ad_audience_overlap
from shopsignal.plans.pages.heavy import approx_heavy_pages
from shopsignal.plans.payments.orders import approx_pay_latency
from shopsignal.plans.traffic.estimates import (
    approx_returning_visitors,
    approx_visitor_rollup,
)
from tests.support import (
    run_reference_sql,
    numbered,
    collect_sorted_rows,
    run_sql,
    write_shop,
)


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory) -> str:
    """Write a dataset with too many distinct users, URLs and payment latencies for any sketch to stay exact."""
    row_ids = range(150_000)
    pages = [n if n % 2 else math.isqrt(n % 4000) for n in row_ids]
    return write_shop(
        tmp_path_factory.mktemp("crowded_shop"),
        behavior_log=numbered(
            [(n % 90_000, 1, 1, "pv", n % 7 * 20_000) for n in row_ids]
        ),
        access_log=numbered(
            [("10.0.0.1", "-", n % 1000, "GET", f"/{pages[n]}") for n in row_ids]
        ),
        ad_click_log=numbered([(n % 70_001, n % 3, "", "", 0) for n in row_ids]),
        order_log=numbered(
            [
                (n // 2, "pay" if n % 2 else "create", "", n % 2 * (n * n % 50_021))
                for n in row_ids
            ]
        ),
    )


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop", "crowded_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_visitor_rollup(spark, shop, tmp_path):
    exact = run_reference_sql(shop, "exact_visitor_rollup")
    estimated = collect_sorted_rows(
        approx_visitor_rollup(spark, shop, str(tmp_path / "sketches"))
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )
    sketches = spark.read.parquet(str(tmp_path / "sketches"))
    assert sketches.filter(F.length("sketch") < 17_000).count() == sum(
        row[0] == "hour" for row in exact
    )


def test_heavy_pages(spark, shop):
    exact = {
        (day, url): (requests, total)
        for day, url, requests, total in run_reference_sql(shop, "daily_page_requests")
    }
    estimated = collect_sorted_rows(approx_heavy_pages(spark, shop))
    assert {row[:2] for row in estimated} >= {
        key for key, (requests, total) in exact.items() if requests >= total / 100
    }
    for day, url, estimate, day_requests in estimated:
        requests, total = exact[day, url]
        assert (
            day_requests == total
            and requests >= total / 200
            and abs(estimate - requests) <= total / 200
        )


def test_pay_latency(spark, shop):
    daily_latencies = run_reference_sql(shop, "daily_pay_waits")
    estimated = collect_sorted_rows(approx_pay_latency(spark, shop))
    assert [row[:2] for row in estimated] == [
        (day, len(latencies)) for day, latencies in daily_latencies
    ]
    for (_, count, *quantiles), (_, latencies) in zip(estimated, daily_latencies):
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                latencies[max(min_rank, 1) - 1]
                <= value
                <= latencies[min(max_rank, count) - 1]
            )


def test_audience_overlap(spark, shop):
    audience_query = "select ad_id, list(user_id) from ad_click_log where user_id is not null and ad_id is not null group by 1"
    audiences = {ad: set(users) for ad, users in run_sql(shop, audience_query)}
    estimated = collect_sorted_rows(approx_ad_audience_overlap(spark, shop))
    assert [row[:2] for row in estimated] == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_intersection in estimated:
        exact_union = len(audiences[a] | audiences[b])
        exact_intersection = len(audiences[a] & audiences[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, exact_intersection), abs=max(2, exact_union / 20)
        )
        assert 0 <= approx_intersection <= approx_union


def test_saved_bloom_table_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_members = 100_000
    BloomTable.build(spark.range(num_members), "id").save(str(tmp_path / "bloom"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "bloom").glob("*.parquet"))
        < 4 * num_members
    )
    positives = (
        BloomTable.load(spark, str(tmp_path / "bloom"))
        .mark(spark.range(2 * num_members), "id", "found")
        .filter("found")
    )
    assert positives.filter(F.col("id") < num_members).count() == num_members
    assert positives.count() - num_members < num_members / 1000
