from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.functions.hashing import bitmap_offset
from shopsignal.functions.time import DAY, HOUR, MINUTE, SECOND, ZERO
from shopsignal.operators.lateness import WatermarkedWindows, with_watermark
from shopsignal.operators.ranking import (
    first_n_per_group,
    format_ranking_report,
    top_n_over_spans,
    top_n_per_window,
)
from shopsignal.operators.sketches import build_bitmap_chunks
from shopsignal.operators.windows import (
    count_spans,
    sliding_windows,
    window_count,
    window_distinct,
    with_window_start,
)
from shopsignal.session import default_settings
from tests.support import (
    ORIGIN,
    assert_same_rows,
    make_df,
    numbered,
    collect_sorted_rows,
)

SCHEMA = "item bigint, user bigint, ts timestamp"
EPOCH = -int(ORIGIN.timestamp())

# Timestamps around the Unix epoch cross both zero and a boundary where running sums reset.
visits_strategy = st.lists(
    st.tuples(
        st.integers(0, 6), st.integers(0, 3), st.integers(EPOCH - 300, EPOCH + 300)
    ),
    max_size=80,
)
overlaps = st.sampled_from([1, 2, 3, 8, 12, 33])
hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def _assign_windows(rows, overlap):
    return [
        ((ts // 5 + step) * 5, item, user)
        for item, user, ts in rows
        for step in range(1, overlap + 1)
    ]


@hypothesis_settings
@given(visits_strategy, overlaps)
def test_window_count_matches_spark_builtin_window(spark, rows, overlap):
    events = make_df(spark, rows, SCHEMA)
    expected = events.groupBy(
        F.window("ts", f"{5 * overlap} seconds", "5 seconds"), "item"
    ).count()
    windows = sliding_windows(5 * overlap * SECOND, 5 * SECOND)
    counts = with_window_start(window_count(events, ["item"], windows), windows)
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        expected, "window.start", "window.end", "item", "count"
    )


@hypothesis_settings
@given(visits_strategy, overlaps)
def test_distinct_counts_equal_set_sizes(spark, rows, overlap):
    expected = Counter(
        (end, item) for end, item, _ in set(_assign_windows(rows, overlap))
    )
    windows = sliding_windows(5 * overlap * SECOND, 5 * SECOND)
    counts = window_distinct(make_df(spark, rows, SCHEMA), "user", windows, ["item"])
    assert_same_rows(counts, [(*key, count) for key, count in expected.items()])


@hypothesis_settings
@given(visits_strategy, overlaps)
def test_top_n_over_spans_matches_per_window_ranking(spark, rows, overlap):
    counts = defaultdict(Counter)
    for end, item, _ in _assign_windows(rows, overlap):
        counts[end][item] += 1
    expected = [
        (end, rank, *entry)
        for end, item_counts in counts.items()
        for rank, entry in enumerate(
            sorted(item_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:2],
            start=1,
        )
    ]
    windows = sliding_windows(5 * overlap * SECOND, 5 * SECOND)
    spans = count_spans(make_df(spark, rows, SCHEMA), ["item"], windows, "views")
    assert_same_rows(top_n_over_spans(spans, windows, "item", "views", 2), expected)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = make_df(spark, [(1, 1, 3599.999999), (1, 1, 3600)], SCHEMA)
    assert collect_sorted_rows(window_count(events, [])) == [(3600, 1), (7200, 1)]


def test_event_is_counted_in_every_overlapping_one_day_window(spark):
    counts = window_count(
        make_df(spark, [(1, 1, 0)], SCHEMA), [], sliding_windows(DAY, 5 * SECOND)
    )
    assert collect_sorted_rows(counts) == [(end, 1) for end in range(5, 86_401, 5)]


@pytest.mark.parametrize(
    "size, slide", [(HOUR, 7 * MINUTE), (MINUTE, HOUR), (HOUR, ZERO)]
)
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError):
        sliding_windows(size, slide)


def test_top_n_breaks_ties_by_ascending_key(spark):
    counts = make_df(
        spark,
        [(0, "b", 2), (0, "a", 2), (0, "c", 1)],
        "window_end timestamp, url string, hits bigint",
    )
    assert collect_sorted_rows(top_n_per_window(counts, "url", "hits", 2)) == [
        (0, 1, "a", 2),
        (0, 2, "b", 2),
    ]


def test_two_stage_ranking_above_group_limit_threshold_preserves_results(spark):
    df = spark.range(100).select((F.col("id") % 2).alias("group"), "id")
    with default_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert collect_sorted_rows(
            first_n_per_group(df, ["group"], ["id"], 5), "id", "place"
        ) == [(n, n // 2 + 1) for n in range(10)]


def test_report_is_ordered_by_rank_and_applies_utc_offset(spark):
    rankings = make_df(
        spark,
        [(300, 2, "/%d", 4), (300, 1, "/", 9)],
        "window_end timestamp, place int, url string, hits bigint",
    )
    assert format_ranking_report(
        rankings, "url", "hits", "URL", 8 * HOUR
    ).first().report == (
        "窗口结束时间：2025-03-09 08:05:00.0\nNO1：\tURL = /\t热门度 = 9\nNO2：\tURL = /%d\t热门度 = 4\n\n"
        + "=" * 42
        + "\n\n"
    )


@pytest.mark.parametrize("bits, visitors", [(2**29, 2), (64, 1), (1, 1)])
def test_users_with_bitmap_hash_collision_are_counted_once(spark, bits, visitors):
    events = make_df(spark, [(1, 10, 0), (1, 23, 1), (1, 10, 2)], SCHEMA)
    assert collect_sorted_rows(
        build_bitmap_chunks(events, ["item"], bitmap_offset(F.col("user"), bits)),
        "set_bits",
    ) == [(visitors,)]


def test_late_event_is_counted_only_in_open_windows(spark):
    watermarked_windows = WatermarkedWindows(
        sliding_windows(10 * MINUTE, 5 * SECOND), MINUTE
    )
    events = make_df(
        spark, numbered([(1001,), (340,), (339,), (345,)]), "seq bigint, ts timestamp"
    )
    watermarked_events = with_watermark(events, SECOND)
    assert collect_sorted_rows(
        watermarked_windows.late_events(watermarked_events).drop("seq")
    ) == [(339, 1000, 935), (340, 1000, 940)]
    windowed_events = watermarked_windows.windows.expand(
        watermarked_windows.ranges(watermarked_events).filter(
            "first_window <= last_window"
        )
    )
    assert collect_sorted_rows(windowed_events, "window_end", "ts")[:2] == [
        (945, 345),
        (1005, 1001),
    ]
