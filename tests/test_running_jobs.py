"""Tests for the incremental output of streaming jobs."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopsignal.functions.time import HOUR, SECOND, ZERO
from shopsignal.plans.accounts.alerts import (
    run_login_burst_alerts,
    run_login_pair_alerts,
)
from shopsignal.plans.marketing.channels import (
    run_channel_activity,
    run_closed_channel_counts,
)
from shopsignal.plans.marketing.click_streams import (
    run_ad_clicks_by_province,
    run_closed_province_clicks,
)
from shopsignal.plans.overview.alert_routing import run_alert_routing
from shopsignal.plans.pages.rankings import run_hot_pages, run_live_page_rankings
from shopsignal.plans.payments.order_streams import (
    run_closed_order_audit,
    run_order_audit,
    run_order_timeouts,
)
from shopsignal.plans.payments.orders import NOT_CREATED, NOT_PAID, PAID_LATE
from shopsignal.plans.payments.receipt_streams import (
    run_closed_reconciliation,
    run_reconcile_payments,
    run_silent_pay_channels,
)
from shopsignal.plans.payments.unmatched_alerts import run_unmatched_alerts
from shopsignal.plans.shoppers.journeys import run_abandoned_carts, run_user_sessions
from shopsignal.plans.traffic.hourly import (
    run_page_views,
    run_unique_visitors,
    run_unique_visitors_bitmap,
)
from shopsignal.plans.trending.items import (
    hot_items_report,
    run_closed_hot_items,
    run_hot_items,
)
from shopsignal.sources.lines import LINE_SCHEMA
from shopsignal.sources.tables import SCHEMAS
from shopsignal.streaming import tables
from shopsignal.streaming.history import EventHistory, DependencyWindow
from shopsignal.streaming.job import Job
from shopsignal.streaming.sinks import write_labelled
from tests.support import (
    ContinuousJob,
    StreamInputDir,
    assert_same_rows,
    timestamp_at,
    epoch_seconds_at,
    make_df,
    numbered,
    collect_sorted_rows,
)
from tests.test_login_rules import reference_bursts


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "in")


@pytest.fixture
def job(spark, tmp_path):
    return Job(spark, str(tmp_path / "out"))


def follow(run, job: Job, *input_dirs: StreamInputDir):
    return run(
        ContinuousJob(job.spark, job.output, console=job.console),
        *(input_dir.stream() for input_dir in input_dirs),
    )


def view(user_id: int, item_id: int, seconds: int, behavior: str = "pv") -> str:
    return f"{user_id},{item_id},1,{behavior},{epoch_seconds_at(seconds)}"


def make_access_log_line(url: str, seconds: int, method: str = "GET") -> str:
    return (
        f"10.0.0.1 - - {timestamp_at(seconds):%d/%m/%Y:%H:%M:%S} +0000 {method} {url}"
    )


def read_part_files(directory: Path) -> str:
    return "".join(
        part_file.read_text(encoding="utf-8")
        for part_file in sorted(directory.glob("part-*"))
    )


def test_late_view_updates_ranking_and_reports_only_affected_windows(job, inbox):
    inbox.deliver_lines(view(1, 20, 0), view(1, 30, 9000))
    run_hot_items(job, inbox.stream(), top=1)
    inbox.deliver_lines(view(1, 10, -3300))
    rankings = run_hot_items(job, inbox.stream(), top=1)
    assert [row for row in collect_sorted_rows(rankings) if 0 < row[0] <= 600] == [
        (300, 1, 10, 1),
        (600, 1, 20, 1),
    ]
    updated_reports = read_part_files(Path(job.output, "reports", "batch_id=1"))
    assert updated_reports.count("窗口结束时间") == 12
    assert (
        "窗口结束时间：2025-03-09 00:05:00.0\nNO1：\t商品ID = 10\t热门度 = 1\n\n"
        + "=" * 42
        + "\n\n"
        in updated_reports
    )


def test_written_reports_match_returned_text(spark, odd_shop, tmp_path):
    reports = [
        text
        for _, text in collect_sorted_rows(
            hot_items_report(spark, odd_shop, str(tmp_path / "reports"))
        )
    ]
    written_text = read_part_files(tmp_path / "reports")
    assert len(written_text) == sum(map(len, reports)) and all(
        report in written_text for report in reports
    )


def test_request_too_late_for_all_windows_goes_to_late_output(spark, job, inbox):
    inbox.deliver_lines(make_access_log_line("/form", 1001, "POST"))
    run_hot_pages(job, inbox.stream())
    inbox.deliver_lines(
        make_access_log_line("/missed", 340), make_access_log_line("/caught", 345)
    )
    assert collect_sorted_rows(run_hot_pages(job, inbox.stream())) == [
        (945, 1, "/caught", 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/late"), "url", "watermark_ts"
    ) == [("/missed", 1000)]
    assert "NO1：\t页面URL = /caught\t热门度 = 1\n" in read_part_files(
        Path(job.output, "reports", "batch_id=1")
    )


def test_live_page_rankings_emit_provisional_revisable_and_final_results(
    spark, job, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["access_log"])
    arrivals = [
        (0, "GET", "/b"),
        (30, "POST", "/"),
        (1, "GET", "/a"),
        (7200, "POST", "/"),
    ]
    requests = numbered(("", "-", *arrival) for arrival in arrivals)
    for rows in (requests[:1], requests[1:3], requests[3:]):
        input_dir.deliver(rows)
        rankings = run_live_page_rankings(job, input_dir.stream())
    assert collect_sorted_rows(
        rankings.filter(F.col("window_end") == timestamp_at(5)),
        "edition",
        "as_of",
        "status",
        "place",
        "url",
    ) == [
        (0, 0, "provisional", 1, "/b"),
        (1, 30, "revisable", 1, "/a"),
        (1, 30, "revisable", 2, "/b"),
        (2, 7200, "final", 1, "/a"),
        (2, 7200, "final", 2, "/b"),
    ]
    assert collect_sorted_rows(
        rankings.filter("edition = 2").groupBy("status").count()
    ) == [("final", 240)]


@pytest.mark.parametrize(
    "run", [run_page_views, run_unique_visitors, run_unique_visitors_bitmap]
)
def test_hourly_count_is_updated_only_within_max_lateness(job, inbox, run):
    job = replace(job, max_lateness=HOUR)
    batches = (
        [view(1, 1, 0)],
        [view(2, 1, 5), view(2, 1, 36_000)],
        [view(3, 1, 36_001)],
        [view(4, 1, 9)],
    )
    for lines, expected_count in zip(batches, (1, 2, 2, 2)):
        inbox.deliver_lines(*lines)
        assert collect_sorted_rows(run(job, inbox.stream()))[0] == (
            3600,
            expected_count,
        )


def test_counted_behavior_is_configurable(job, inbox):
    inbox.deliver_lines(view(1, 1, 0), view(2, 1, 0, "uv"), view(3, 1, 0, "uv"))
    assert collect_sorted_rows(
        run_unique_visitors(job, inbox.stream(), behavior="uv")
    ) == [(3600, 2)]


@pytest.mark.parametrize("bits", [0, -8, 1000, 2**60])
def test_invalid_bitmap_size_is_rejected_before_writing_output(job, inbox, bits):
    with pytest.raises(ValueError, match="bitmap"):
        run_unique_visitors_bitmap(job, inbox.stream(), bits)
    assert not Path(job.output).exists()


def test_late_click_causes_previously_counted_click_to_exceed_cap(spark, job, inbox):
    inbox.deliver_lines(f"1,1,South,Town,{epoch_seconds_at(10)}")
    run_ad_clicks_by_province(job, inbox.stream(), cap=1)
    inbox.deliver_lines(f"1,1,North,Town,{epoch_seconds_at(0)}")
    counts = run_ad_clicks_by_province(job, inbox.stream(), cap=1)
    assert collect_sorted_rows(counts) == [
        (end, "North", 1) for end in range(5, 3601, 5)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/warning"), "ts", "msg"
    ) == [(10, "Click ad over 1 times today.")]


def test_login_pair_alert_is_written_in_same_batch_as_second_failure(job, inbox):
    for seconds, expected_alerts in ((10, []), (20, []), (3, [(20, 3)])):
        inbox.deliver_lines(f"1,10.0.0.1,fail,{epoch_seconds_at(seconds)}")
        assert (
            collect_sorted_rows(
                run_login_pair_alerts(job, inbox.stream()),
                "first_fail_ts",
                "last_fail_ts",
            )
            == expected_alerts
        )


@pytest.mark.parametrize("min_failures", [1, 3])
def test_late_logins_shift_subsequent_bursts(job, inbox, min_failures):
    rng = random.Random(min_failures)
    outcomes = ("fail",) * 9 + ("success",)
    rows = numbered(
        [
            (
                rng.randint(1, 40),
                "",
                rng.choice(outcomes),
                n // 25 - 15 - rng.randint(0, 4),
            )
            for n in range(900)
        ]
    )
    lines = [
        f"{user_id},,{outcome},{epoch_seconds_at(ts)}"
        for _, user_id, _, outcome, ts in rows
    ]
    for start in range(0, 900, 300):
        inbox.deliver_lines(*lines[start : start + 300])
        alerts = run_login_burst_alerts(job, inbox.stream(), min_failures)
    assert_same_rows(alerts.drop("msg"), reference_bursts(rows, min_failures, span=2))


@pytest.mark.parametrize("run", [run_order_timeouts, run_order_audit])
def test_timeout_is_emitted_at_deadline_and_retracted_by_late_arriving_payment(
    job, inbox, run
):
    inbox.deliver_lines(
        f"1,create,,{epoch_seconds_at(-100)}",
        f"2,create,,{epoch_seconds_at(-90)}",
        f"2,pay,t,{epoch_seconds_at(799)}",
    )
    assert collect_sorted_rows(follow(run, job, inbox), "order_id", "label") == [
        (2, "paid")
    ]
    inbox.deliver_lines(f"3,create,,{epoch_seconds_at(800)}")
    assert collect_sorted_rows(follow(run, job, inbox), "order_id", "label") == [
        (1, "timeout"),
        (2, "paid"),
    ]
    inbox.deliver_lines(f"1,pay,t,{epoch_seconds_at(0)}")
    assert collect_sorted_rows(follow(run, job, inbox), "order_id", "label") == [
        (1, "paid"),
        (2, "paid"),
    ]
    for _ in range(2):
        assert collect_sorted_rows(run(job, inbox.stream()), "order_id", "label") == [
            (1, "paid"),
            (2, "paid"),
            (3, "timeout"),
        ]
    inbox.deliver_lines(
        f"3,pay,t,{epoch_seconds_at(801)}",
        f"4,create,,{epoch_seconds_at(802)}",
        f"4,pay,t,{epoch_seconds_at(803)}",
    )
    assert collect_sorted_rows(run(job, inbox.stream()), "label") == [("paid",)] * 4
    timeouts = collect_sorted_rows(
        job.spark.read.parquet(f"{job.output}/timeout"), "order_id", "retracted"
    )
    assert timeouts == [(1, False), (1, True), (3, False), (3, True)]


@pytest.mark.parametrize(
    "run, inputs",
    [
        (run_abandoned_carts, {"behavior_log": [(1, 7, 1, 1, "cart", 0)]}),
        (
            run_alert_routing,
            {
                "login_log": [],
                "ad_click_log": [],
                "order_log": [(1, 7, "create", "", 0)],
            },
        ),
        (
            run_reconcile_payments,
            {"orders": [(1, f"7,pay,a,{epoch_seconds_at(0)}")], "receipts": []},
        ),
        (
            run_unmatched_alerts,
            {"raw_lines": [(1, "receipt", f"a,card,{epoch_seconds_at(0)}")]},
        ),
    ],
)
def test_end_of_input_fires_pending_timeouts_without_new_file(
    spark, job, tmp_path, run, inputs
):
    input_dirs = [
        StreamInputDir(spark, tmp_path / name, SCHEMAS.get(name, LINE_SCHEMA))
        for name in inputs
    ]
    for input_dir, rows in zip(input_dirs, inputs.values()):
        input_dir.deliver(rows)
    assert follow(run, job, *input_dirs).isEmpty()
    assert run(job, *(input_dir.stream() for input_dir in input_dirs)).count() == 1


def test_lagging_receipt_stream_causes_no_false_unmatched_payments(
    spark, job, inbox, tmp_path
):
    receipts_dir = StreamInputDir(spark, tmp_path / "receipts")

    def reconcile_and_collect() -> list[tuple]:
        return collect_sorted_rows(
            follow(run_reconcile_payments, job, inbox, receipts_dir), "tx_id", "status"
        )

    inbox.deliver_lines(
        f"1,pay,a,{epoch_seconds_at(0)}",
        f"2,pay,b,{epoch_seconds_at(0)}",
        f"3,create,,{epoch_seconds_at(90_000)}",
    )
    assert reconcile_and_collect() == []
    receipts_dir.deliver_lines(
        f"a,card,{epoch_seconds_at(5)}", f"c,card,{epoch_seconds_at(1)}"
    )
    assert reconcile_and_collect() == [("a", "matched"), ("c", "unmatched_receipt")]
    inbox.deliver_lines(f"4,pay,c,{epoch_seconds_at(4)}")
    receipts_dir.deliver_lines(f"d,card,{epoch_seconds_at(6)}")
    assert reconcile_and_collect() == [
        ("a", "matched"),
        ("b", "unmatched_payment"),
        ("c", "matched"),
    ]


def test_unmatched_alert_is_printed_when_due_and_cleared_by_late_match(
    spark, job, tmp_path, monkeypatch
):
    printed_labels = []
    monkeypatch.setattr(
        tables,
        "write_labelled",
        lambda df, label, **options: printed_labels.append(label),
    )
    input_dir = StreamInputDir(spark, tmp_path / "landed", SCHEMAS["raw_lines"])
    lines = [
        ("order", f"1,pay,a,{epoch_seconds_at(0)}"),
        ("order", f"2,create,,{epoch_seconds_at(6)}"),
    ]
    lines = numbered(
        [
            *lines,
            ("receipt", f"b,card,{epoch_seconds_at(6)}"),
            ("receipt", f"a,card,{epoch_seconds_at(5)}"),
        ]
    )
    batches = (
        (lines[:2], []),
        (lines[2:3], ["unmatched pays"]),
        (lines[3:], ["unmatched pays", "cleared"]),
    )
    for rows, expected_labels in batches:
        printed_labels.clear()
        input_dir.deliver(rows)
        follow(run_unmatched_alerts, replace(job, console=True), input_dir)
        assert printed_labels == expected_labels
    assert collect_sorted_rows(spark.read.parquet(f"{job.output}/cleared")) == [
        (1, "unmatched pays", "a", 5, 3, 4, 2)
    ]


def test_long_window_is_written_once_at_end_and_updated_only_for_late_events(
    spark, job, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["marketing_log"])
    for minute in range(20):
        input_dir.deliver([(minute, "device", "view", "store", 60 * minute)])
    num_windows = run_channel_activity(job, input_dir.stream(files_per_batch=1)).count()
    assert (
        num_windows
        == 17_280 + 19 * 12
        == spark.read.parquet(f"{job.output}/activity").count()
    )
    input_dir.deliver([(20, "device", "view", "store", 18 * 60)])
    assert (
        dict(
            collect_sorted_rows(
                follow(run_channel_activity, job, input_dir), "window_end", "events"
            )
        )[19 * 60]
        == 20
    )
    assert spark.read.parquet(f"{job.output}/activity").count() == num_windows + 12


def test_event_too_late_for_closed_window_is_counted_in_open_windows(
    spark, job, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["marketing_log"])
    events = numbered(
        ("", "uninstall" if ts == 7 else "view", "store", ts) for ts in (0, 7, 11, 1)
    )
    for rows in (events[:3], events[3:]):
        input_dir.deliver(rows)
        counts = run_closed_channel_counts(job, input_dir.stream(), delay=2 * SECOND)
    assert collect_sorted_rows(counts, "window_end", "events", "closed_seq")[:3] == [
        (5, 1, 2),
        (10, 2, None),
        (15, 3, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/counts"), "window_end"
    ) == [(5,)]
    assert collect_sorted_rows(spark.read.parquet(f"{job.output}/too_late"), "seq") == [
        (4,)
    ]


@pytest.mark.parametrize("run", [run_ad_clicks_by_province, run_closed_province_clicks])
@pytest.mark.parametrize("reset, days", [(True, 2), (False, 1)])
def test_click_cap_resets_daily_only_when_reset_is_enabled(
    spark, job, inbox, run, reset, days
):
    for day in range(2):
        inbox.deliver_lines(*[f"1,1,North,Town,{epoch_seconds_at(day * 86_400)}"] * 3)
        counts = run(job, inbox.stream(), cap=1, reset=reset)
    assert collect_sorted_rows(counts, "click_count") == [(1,)] * 720 * days
    assert (
        collect_sorted_rows(spark.read.parquet(f"{job.output}/warning"), "seq")
        == [(2,), (5,)][:days]
    )


def test_late_event_merges_two_sessions(spark, job, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["behavior_log"])
    input_dir.deliver([(1, 7, 1, 1, "pv", -1800), (2, 7, 1, 1, "buy", 1800)])
    assert run_user_sessions(job, input_dir.stream()).count() == 2
    input_dir.deliver([(3, 7, 1, 1, None, 0)])
    assert collect_sorted_rows(run_user_sessions(job, input_dir.stream())) == [
        (7, -1800, 1800, 3, 1, 1)
    ]


def test_late_event_extends_multi_day_session(spark, job, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["behavior_log"])
    for event_times in (range(0, 300_001, 1500), [-1800]):
        input_dir.deliver([(ts, 7, 1, 1, "pv", ts) for ts in event_times])
        sessions = run_user_sessions(job, input_dir.stream())
    assert collect_sorted_rows(sessions) == [(7, -1800, 300_000, 202, 202, 0)]


def test_late_login_failure_shifts_bursts_across_two_day_boundaries(job, inbox):
    for event_times in (range(-10, 86_420, 2), [-12]):
        inbox.deliver_lines(*(f"1,,fail,{epoch_seconds_at(ts)}" for ts in event_times))
        alerts = run_login_burst_alerts(job, inbox.stream())
    assert collect_sorted_rows(alerts, "first_fail_ts", "last_fail_ts") == [
        (ts, ts + 2) for ts in range(-12, 86_418, 4)
    ]


def test_events_beyond_max_lateness_go_to_too_late_output(spark, job, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["behavior_log"])
    for rows in (
        [(1, 7, 1, 1, "pv", 3600)],
        [(2, 8, 1, 1, "pv", 0), (3, 9, 1, 1, "pv", -1)],
    ):
        input_dir.deliver(rows)
        sessions = run_user_sessions(
            replace(job, max_lateness=HOUR), input_dir.stream()
        )
    assert collect_sorted_rows(sessions, "user_id") == [(7,), (8,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/too_late"), "user_id"
    ) == [(9,)]


def test_arrival_ordered_job_fails_when_seq_decreases_across_batches(job, inbox):
    inbox.deliver([(seq, f"1,10.0.0.1,fail,{epoch_seconds_at(0)}") for seq in (10, 11)])
    assert collect_sorted_rows(run_login_pair_alerts(job, inbox.stream()), "seq") == [
        (11,)
    ]
    inbox.deliver([(5, f"1,10.0.0.1,fail,{epoch_seconds_at(0)}")])
    with pytest.raises(StreamingQueryException, match="seq 5 came after 11"):
        run_login_pair_alerts(job, inbox.stream())


def test_batch_reads_only_history_within_dependency_window(spark, job):
    history = EventHistory(job, "events", DependencyWindow(["key"], back=2 * SECOND))
    schema = "key bigint, ts timestamp"
    with job.batch():
        history.add(
            make_df(
                spark, [(1, -200_000), (1, -3), (1, -1), (2, -1), (1, 600)], schema
            ),
            0,
        )
        events = history.add(make_df(spark, [(1, 0)], schema), 1).events
    assert collect_sorted_rows(events) == [(1, -1), (1, 0)]
    assert not any("day=2025-03-06" in file for file in events.inputFiles())


def collect_closed_rows(df, *columns: str) -> list[tuple]:
    return collect_sorted_rows(df.filter("not is_open").drop("is_open"), *columns)


def test_closed_ranking_is_appended_once_and_never_updated(spark, job, inbox):
    for lines, expected_count in (
        ([view(1, 20, 0)], 0),
        ([view(1, 20, 4201)], 12),
        ([view(1, 10, 0)], 12),
    ):
        inbox.deliver_lines(*lines)
        assert (
            collect_closed_rows(run_closed_hot_items(job, inbox.stream()), "item_id")
            == [(20,)] * expected_count
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/too_late"), "item_id"
    ) == [(10,)]


def test_far_future_timestamp_does_not_close_open_orders(job, inbox):
    for line in (
        "1,create,,4102444799",
        f"2,create,,{epoch_seconds_at(0)}",
        f"3,create,,{epoch_seconds_at(9000)}",
    ):
        inbox.deliver_lines(line)
        outcomes = follow(run_closed_order_audit, job, inbox)
    assert collect_sorted_rows(outcomes, "order_id", "is_open") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_payment_after_order_state_eviction_is_reported_as_not_created(job, inbox):
    job = replace(job, max_lateness=ZERO)
    inbox.deliver_lines(
        f"1,create,,{epoch_seconds_at(0)}",
        f"2,create,,{epoch_seconds_at(100)}",
        f"2,pay,t,{epoch_seconds_at(1010)}",
    )
    outcomes = run_closed_order_audit(job, inbox.stream(), grace=60 * SECOND)
    assert collect_closed_rows(outcomes, "order_id", "msg") == [(1, NOT_PAID)]
    inbox.deliver_lines(
        f"1,pay,t,{epoch_seconds_at(2000)}", f"3,create,,{epoch_seconds_at(9000)}"
    )
    outcomes = run_closed_order_audit(job, inbox.stream(), grace=60 * SECOND)
    assert collect_closed_rows(outcomes, "order_id", "msg") == [
        (1, NOT_PAID),
        (1, NOT_CREATED),
        (2, PAID_LATE),
    ]


def test_closed_reconciliation_matches_out_of_order_receipt_and_expires_unmatched_payment(
    spark, job, inbox, tmp_path
):
    receipts_dir = StreamInputDir(spark, tmp_path / "receipts")
    inbox.deliver_lines(
        f"1,pay,a,{epoch_seconds_at(0)}",
        f"2,pay,b,{epoch_seconds_at(0)}",
        f"3,pay,c,{epoch_seconds_at(3)}",
    )
    receipts_dir.deliver_lines(f"c,card,{epoch_seconds_at(3)}")
    assert collect_closed_rows(
        run_closed_reconciliation(job, inbox.stream(), receipts_dir.stream()), "tx_id"
    ) == [("c",)]
    inbox.deliver_lines(f"4,pay,d,{epoch_seconds_at(1000)}")
    receipts_dir.deliver_lines(
        f"a,card,{epoch_seconds_at(2)}", f"e,card,{epoch_seconds_at(1000)}"
    )
    assert collect_sorted_rows(
        run_closed_reconciliation(job, inbox.stream(), receipts_dir.stream()),
        "tx_id",
        "status",
        "is_open",
    ) == [
        ("a", "matched", False),
        ("b", "unmatched_payment", False),
        ("c", "matched", False),
        ("d", "unmatched_payment", True),
        ("e", "unmatched_receipt", True),
    ]


def test_inactive_pay_channel_is_reported_during_outage(spark, job, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "log", SCHEMAS["receipt_log"])
    input_dir.deliver(
        numbered([("a", "bank", 0), ("b", "card", 300), ("c", "card", 2100)])
    )
    assert collect_closed_rows(run_silent_pay_channels(job, input_dir.stream())) == []
    input_dir.deliver([(4, "d", "card", 2101)])
    assert collect_closed_rows(run_silent_pay_channels(job, input_dir.stream())) == [
        ("bank", 1800, 0, 1)
    ]


def test_write_labelled_supports_streaming_input(spark, inbox, tmp_path):
    inbox.deliver_lines("a line")
    path = str(tmp_path / "emitted")
    query = write_labelled(
        inbox.stream(),
        "data",
        "parquet",
        path=path,
        checkpointLocation=str(tmp_path / "progress"),
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(spark.read.parquet(path)) == [("data", 1, "a line")]
