"""Test that a micro-batch scans only the stored data near its own events, regardless of history size."""

from pathlib import Path

import pytest

from shopsignal.plans.accounts import alerts
from shopsignal.plans.marketing import channels, click_streams
from shopsignal.plans.pages import rankings
from shopsignal.plans.payments import order_streams
from shopsignal.plans.shoppers import journeys
from shopsignal.plans.trending import items
from shopsignal.sources.lines import LINE_SCHEMA
from shopsignal.sources.tables import SCHEMAS
from shopsignal.streaming.job import Job
from shopsignal.streaming.tables import filter_by_clustered_ids
from tests.support import (
    ContinuousJob,
    StreamInputDir,
    timestamp_at,
    epoch_seconds_at,
    make_df,
    numbered,
    collect_sorted_rows,
    side_by_side,
)

DAY, NOON = 86_400, 43_200


def _run_buys_after_alert(job, logins):
    buys = logins.selectExpr(
        "seq", "user_id", "1L as item_id", "'buy' as behavior", "ts"
    )
    return alerts.run_buys_after_alert(job, logins, buys)


# Job name -> (run function, input table or None for raw lines, function that builds a row for an event time).
JOBS = {
    "hot_items": (
        items.run_hot_items,
        None,
        lambda ts: (f"1,1,1,pv,{epoch_seconds_at(ts)}",),
    ),
    "hot_pages": (
        rankings.run_hot_pages,
        None,
        lambda ts: (f"a - - {timestamp_at(ts):%d/%m/%Y:%H:%M:%S} - GET /",),
    ),
    "bursts": (
        alerts.run_login_burst_alerts,
        None,
        lambda ts: (f"1,a,fail,{epoch_seconds_at(ts)}",),
    ),
    "takeovers": (
        alerts.run_account_takeovers,
        "login_log",
        lambda ts: (1, "a", "fail", ts),
    ),
    "buys_after_alert": (
        _run_buys_after_alert,
        "login_log",
        lambda ts: (1, "a", "fail", ts),
    ),
    "province_clicks": (
        click_streams.run_ad_clicks_by_province,
        None,
        lambda ts: (f"1,1,a,a,{epoch_seconds_at(ts)}",),
    ),
    "channels": (
        channels.run_channel_activity,
        "marketing_log",
        lambda ts: ("a", "view", "store", ts),
    ),
    "timeouts": (
        order_streams.run_order_timeouts,
        None,
        lambda ts: (f"1,create,,{epoch_seconds_at(ts)}",),
    ),
    "sessions": (
        journeys.run_user_sessions,
        "behavior_log",
        lambda ts: (1, 1, 1, "pv", ts),
    ),
}


def corrupt_files(files) -> None:
    """Deliberately corrupt stored files, so that a job fails if it reads one."""
    assert [file.write_text("not Parquet") for file in files]


def _run_with_corrupted_partitions(spark, name: str, base_dir: Path) -> None:
    run_job, table, make_row = JOBS[name]
    input_dir = StreamInputDir(spark, base_dir / "in", SCHEMAS.get(table, LINE_SCHEMA))
    job = ContinuousJob(spark, str(base_dir / "out"))
    rows = numbered(
        make_row(day * DAY + NOON) for day in [*range(9), 0] for _ in range(2)
    )
    input_dir.deliver(rows[:-4])
    run_job(job, input_dir.stream())
    corrupt_files(
        base_dir.glob(f"out/**/day={timestamp_at(4 * DAY):%Y-%m-%d}/*/*.parquet")
    )
    input_dir.deliver(rows[-4:])
    run_job(job, input_dir.stream())


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("runs")
    with side_by_side(
        request,
        spark,
        lambda session, name: _run_with_corrupted_partitions(
            session, name, base_dir / name
        ),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_prunes_partitions_between_late_and_current_events(request, runs, name):
    runs[request.node.nodeid].result()


def test_in_order_clicks_reach_cap_without_reading_click_history(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in", SCHEMAS["ad_click_log"])
    job = Job(spark, str(tmp_path / "out"))
    for ts in range(3):
        input_dir.deliver([(ts, 1, 1, "a", "a", ts)])
        warnings = click_streams.run_blacklist_warnings(job, input_dir.stream(), cap=1)
        corrupt_files(tmp_path.glob("out/history/clicks/**/*.parquet"))
    assert collect_sorted_rows(warnings, "ts") == [(1,)]


def test_writes_last_failures_only_for_accounts_in_batch(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in")
    job = Job(spark, str(tmp_path / "out"))
    for users in (range(50), [7]):
        input_dir.deliver_lines(
            *(f"{user},a,fail,{epoch_seconds_at(0)}" for user in users)
        )
        alerts.run_login_pair_alerts(job, input_dir.stream())
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/history/last_failures/batch_id=1"), "user_id"
    ) == [(7,)]


def test_id_filter_is_pushed_down_to_orders_scan(spark, tmp_path, capsys):
    orders = Job(spark, str(tmp_path)).keyed_table(
        "orders", "id bigint", ["id"], clustered_by="id"
    )
    orders.append(spark.range(10_000), 0)
    matched_orders = orders.read(
        before=1,
        part=filter_by_clustered_ids(
            make_df(spark, [(3,), (9990,), (9999,)], "id bigint"), "id"
        ),
    )
    matched_orders.explain("formatted")
    assert (
        "LessThanOrEqual(id,3)),And(GreaterThanOrEqual(id,9990)"
        in capsys.readouterr().out
    )
    assert collect_sorted_rows(matched_orders) == [(3,), (9990,), (9999,)]
