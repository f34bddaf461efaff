import inspect
from datetime import date

import pytest

from shopsignal.catalog import STREAMING_JOBS
from shopsignal.cli import build_parser, main
from tests.support import (
    assert_matches_definition,
    epoch_seconds_at,
    numbered,
    collect_sorted_rows,
    write_shop,
)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_catalog_inputs_match_job_signature(name):
    job = STREAMING_JOBS[name]
    inspect.signature(job.run).bind(
        "job", *(["history"] if job.history else []), *job.inputs
    )


def test_help_lists_jobs_and_reports():
    assert {"hot-items", "ingest-order", "daily-scorecard"} <= set(
        build_parser().format_help().split()
    )


def test_hot_items_ranks_lines_published_to_topic(spark, tmp_path):
    (tmp_path / "views.csv").write_text(
        "".join(f"1,{item},1,pv,{epoch_seconds_at(0)}\n" for item in (5, 6, 6))
    )
    main(
        [
            "publish-lines",
            "--input",
            f"{tmp_path}/views.csv",
            "--destination",
            f"{tmp_path}/bus",
            "--topic",
            "views",
        ]
    )
    main(
        [
            "hot-items",
            "--input",
            f"{tmp_path}/bus#views",
            "--output",
            f"{tmp_path}/out",
            "--top",
            "1",
        ]
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/rankings"), "item_id", "views"
        )
        == [(6, 2)] * 12
    )


def test_unnumbered_files_preserve_arrival_order_across_runs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for filename, event_times in (("b.csv", (0, 50)), ("a.csv", (40, 90))):
        (tmp_path / "in" / filename).write_text(
            "".join(f"7,10.0.0.1,fail,{epoch_seconds_at(ts)}\r\n" for ts in event_times)
        )
        main(
            [
                "login-pair-alerts",
                "--input",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/alerts"), "first_fail_ts", "last_fail_ts"
    ) == [(50, 40)]


def test_ingests_one_numbered_file_per_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for seq in (1, 2):
        (tmp_path / "in" / f"{seq}.txt").write_text(
            f"{seq}\tt{seq},card,{epoch_seconds_at(0)}\n"
        )
    path_args = ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    main(
        [
            "ingest-receipt",
            *path_args,
            "--numbered",
            "--files-per-batch",
            "1",
            "--strict",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/receipt"), "batch_id"
    ) == [(0,), (1,)]


def test_job_reads_both_inputs_from_landing_table(spark, odd_shop, tmp_path):
    landing_path = f"{odd_shop}/raw_lines.parquet"
    main(
        [
            "reconcile-payments",
            "--orders",
            landing_path,
            "--receipts",
            landing_path,
            "--output",
            str(tmp_path),
        ]
    )
    for status in ("matched", "unmatched_payment", "unmatched_receipt"):
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / status)).select("status").distinct()
        ) == [(status,)]


@pytest.mark.parametrize("report", ["ad_billing", "capped_ad_clicks"])
def test_writes_report_and_fails_if_output_exists(spark, odd_shop, tmp_path, report):
    command = [
        report.replace("_", "-"),
        "--data",
        odd_shop,
        "--output",
        f"{tmp_path}/out",
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert_matches_definition(spark.read.parquet(f"{tmp_path}/out"), report, odd_shop)


def test_consumes_topic_in_batches_with_consumer_properties(spark, tmp_path):
    (tmp_path / "views.csv").write_text(f"1,5,1,pv,{epoch_seconds_at(0)}\n")
    for _ in range(2):
        main(
            [
                "publish-lines",
                "--input",
                f"{tmp_path}/views.csv",
                "--destination",
                f"{tmp_path}/bus",
                "--quiet",
            ]
        )
    options = ["--batch-size", "1", "--consumer-property", "client.id=tests", "--quiet"]
    main(
        [
            "consume-topic",
            "--input",
            f"{tmp_path}/bus",
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/behavior"), "message_offset", "batch_id"
    ) == [(0, 0), (1, 1)]


def test_access_log_time_zone_is_configurable(spark, tmp_path):
    lines = [(1, "access", "a - - 09/03/2025:07:00:00 - GET /"), (2, "access", "")]
    shop = write_shop(tmp_path / "shop", raw_lines=lines)
    main(
        [
            "landing-page-report",
            "--data",
            shop,
            "--output",
            f"{tmp_path}/landings",
            "--zone",
            "Asia/Shanghai",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/landings/report"), "visit_day"
    ) == [(date(2025, 3, 8),)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/landings/quarantine")
    ) == [(2, "", "missing_fields")]
    main(
        [
            "hot-pages",
            "--input",
            f"{shop}/raw_lines.parquet",
            "--output",
            f"{tmp_path}/pages",
            "--zone",
            "+08:00",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/pages/rankings"), "window_end"
    )[0] == (-3595,)


def test_crawler_thresholds_are_configurable(spark, tmp_path):
    events = [
        (user, 1, 1, "pv", 3600 * hour)
        for user, hours in ((1, 3), (2, 2), (3, 3))
        for hour in range(hours)
    ]
    shop = write_shop(
        tmp_path / "shop", behavior_log=numbered([*events, (3, 1, 1, "buy", 0)])
    )
    main(
        [
            "crawler-accounts",
            "--data",
            shop,
            "--output",
            str(tmp_path),
            "--min-hours",
            "3",
            "--views-per-action",
            "3",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/crawlers")) == [(1,)]


def test_training_days_are_configurable(spark, sample_shop, tmp_path):
    for days in "13":
        main(
            [
                "purchase-propensity",
                "--data",
                sample_shop,
                "--output",
                f"{tmp_path}/{days}",
                "--training-days",
                days,
            ]
        )
    scores_1d, scores_3d = (
        dict(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/{days}"), "user_id", "score"
            )
        )
        for days in "13"
    )
    assert scores_1d.keys() == scores_3d.keys() and scores_1d != scores_3d


def test_daily_click_cap_reset_can_be_enabled_or_disabled():
    path_args = ["--input", "in", "--output", "out"]
    assert (
        build_parser()
        .parse_args(["closed-province-clicks", *path_args, "--reset"])
        .reset
    )
    assert (
        not build_parser()
        .parse_args(["ad-clicks-by-province", *path_args, "--no-reset"])
        .reset
    )
