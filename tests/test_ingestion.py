"""Tests for ingestion from text files and topics. The malformed lines are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.plans.accounts.alerts import run_login_pattern_alerts
from shopsignal.plans.ingestion.loading import (
    publish_lines,
    run_consume_topic,
    run_ingest,
    run_land_messages,
)
from shopsignal.plans.ingestion.merging import run_merge_behavior
from shopsignal.plans.payments.order_streams import run_order_timeouts
from shopsignal.session import default_settings
from shopsignal.sources.feeds import BEHAVIOR, ORDER, access_feed
from shopsignal.sources.lines import (
    LINE_SCHEMA,
    number_lines,
    read_unnumbered_lines,
    read_lines,
    write_lines,
)
from shopsignal.sources.topics import (
    MESSAGE_SCHEMA,
    Consumer,
    broker_options,
    read_messages,
    read_topic,
)
from shopsignal.streaming.job import Job
from tests.support import (
    StreamInputDir,
    epoch_seconds_at,
    make_df,
    numbered,
    collect_sorted_rows,
)


def test_strict_ingest_rejects_whole_batch_on_malformed_line(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in")
    job = Job(spark, str(tmp_path / "out"))
    input_dir.deliver_lines(f"90,create,,{epoch_seconds_at(0)}")
    assert collect_sorted_rows(
        run_ingest(job, input_dir.stream(), ORDER, strict=True)
    ) == [(1, 90, "create", "", 0, None)]
    input_dir.deliver_lines(
        f"90,pay,t1,{epoch_seconds_at(1)}", f"x,pay,t1,{epoch_seconds_at(1)}"
    )
    with pytest.raises(StreamingQueryException, match="malformed order line 3: bad_id"):
        run_ingest(job, input_dir.stream(), ORDER, strict=True)
    assert spark.read.parquet(str(tmp_path / "out" / "order")).count() == 1
    assert collect_sorted_rows(
        run_ingest(job, input_dir.stream(), ORDER), "seq", "error"
    ) == [(1, None), (2, None), (3, "bad_id")]


@pytest.mark.parametrize(
    "zone, seconds",
    [("+08:00", 3), ("Asia/Shanghai", 3), ("America/New_York", 12 * 3600 + 3)],
)
def test_access_log_is_parsed_in_server_time_zone(spark, zone, seconds):
    lines = make_df(
        spark, [(1, "10.0.0.1 - - 09/03/2025:08:00:03 +0000 GET /")], LINE_SCHEMA
    )
    assert collect_sorted_rows(access_feed(zone).records(lines), "ts") == [(seconds,)]


def test_numbered_lines_round_trip_preserves_special_characters(spark, tmp_path):
    lines = [(-1, "\ufeffa\tb"), (2, ""), (3, None), (4, " c\r"), (5, '\\N,"é\x00')]
    write_lines(make_df(spark, lines, LINE_SCHEMA), str(tmp_path / "text"))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path / "text"))) == lines


def test_plain_text_lines_are_numbered_in_file_and_line_order(spark, tmp_path):
    large_file_lines = [f"b{number}" for number in range(300)]
    (tmp_path / "b.csv").write_text("\n".join(large_file_lines))
    (tmp_path / "a.csv").write_bytes(b"z\r\n\r\ny")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines, count = number_lines(read_unnumbered_lines(spark, str(tmp_path)))
        assert (
            collect_sorted_rows(lines)
            == list(enumerate(["z", "", "y", *large_file_lines]))
            and count == 303
        )


def test_published_lines_round_trip_and_append_in_order(spark, tmp_path):
    source = tmp_path / "lines.csv"
    topics = str(tmp_path / "topics")
    source.write_text("1,2\n\n 商品 \n1,2\n", encoding="utf-8")
    assert collect_sorted_rows(publish_lines(spark, str(source), topics)) == [
        ("hotitems", None, "", 0),
        ("hotitems", None, " 商品 ", 8),
        ("hotitems", None, "1,2", 3),
        ("hotitems", None, "1,2", 3),
    ]
    publish_lines(spark, str(source), topics)
    by_offset = dict(
        collect_sorted_rows(
            read_messages(spark, topics, streaming=False), "offset", "value"
        )
    )
    assert [by_offset[offset].decode() for offset in range(8)] == [
        "1,2",
        "",
        " 商品 ",
        "1,2",
    ] * 2


def test_broker_options():
    assert broker_options("kafka://a:9092,b:9092") == {
        "kafka.bootstrap.servers": "a:9092,b:9092"
    }
    assert Consumer({"security.protocol": "SSL"}, batch_size=500).options(
        ["x", "y"]
    ) == {
        "subscribe": "x,y",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.security.protocol": "SSL",
    }
    assert Consumer().options([]) == {
        "subscribePattern": ".*",
        "startingOffsets": "earliest",
    }


def deliver_messages(
    input_dir: StreamInputDir, *messages: tuple[int, int, str | None]
) -> None:
    input_dir.deliver(
        [
            (None, line and line.encode(), "t", partition, offset)
            for partition, offset, line in messages
        ]
    )


def test_uneven_partition_offsets_do_not_drop_rows(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    job = Job(spark, str(tmp_path / "out"))
    partition_offsets = [(0, 0), (1, 0), (2, 4095), (0, 1), (1, 1), (0, 4097)]
    messages = [
        (*position, f"{order},create,,{epoch_seconds_at(order)}")
        for order, position in enumerate(partition_offsets)
    ]
    for batch in (messages[:3], messages[3:]):
        deliver_messages(input_dir, *batch)
        statuses = run_order_timeouts(job, read_topic(spark, str(tmp_path / "in"), "t"))
    assert collect_sorted_rows(statuses, "order_id") == [(order,) for order in range(6)]


def test_arrival_order_job_rejects_multi_partition_topic(spark, tmp_path):
    line = f"1,10.0.0.1,fail,{epoch_seconds_at(0)}"
    deliver_messages(
        StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA),
        (0, 900, line),
        (1, 3, line),
    )
    with pytest.raises(StreamingQueryException, match="several partitions"):
        run_login_pattern_alerts(
            Job(spark, str(tmp_path / "out")),
            read_topic(spark, str(tmp_path / "in"), "t"),
        )


def test_backlog_is_consumed_in_bounded_batches_across_restarts(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    job = Job(spark, str(tmp_path / "out"))
    for offsets in (range(5), range(5, 6)):
        for offset in offsets:
            deliver_messages(
                input_dir,
                (0, offset, f"1,2,3,pv,{epoch_seconds_at(offset)}"),
                (1, offset, None),
            )
        landed = run_consume_topic(
            job, str(tmp_path / "in"), "t", Consumer(batch_size=5)
        )
    expected = [
        (partition, offset, partition == 0)
        for partition in (0, 1)
        for offset in range(6)
    ]
    assert (
        collect_sorted_rows(landed, "topic_partition", "message_offset", "well_formed")
        == expected
    )
    quarantine = spark.read.parquet(f"{job.output}/quarantine/behavior")
    assert collect_sorted_rows(quarantine, "message_offset", "batch_id") == list(
        enumerate([0, 0, 1, 1, 2, 3])
    )


def test_messages_land_exactly_once_partitioned_by_topic_across_restarts(
    spark, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "in", MESSAGE_SCHEMA)
    value = "é".encode()
    batches = (
        [(None, value, "a/b", 0, 4), (None, None, "7", 0, 1)],
        [(None, value, "a/b", 0, 9)],
        [],
    )
    for messages in batches:
        input_dir.deliver(messages)
        landed = run_land_messages(
            Job(spark, str(tmp_path / "out")), input_dir.stream()
        )
    assert collect_sorted_rows(landed) == [("7", 1, 1, 0, 1, 1), ("a/b", 2, 0, 4, 4, 9)]
    assert len(list((tmp_path / "out" / "messages").glob("topic=*"))) == 2


def test_merge_deduplicates_and_writes_only_partitions_with_new_records(
    spark, tmp_path
):
    history = make_df(
        spark,
        numbered([(1, 2, 3, "pv", -5), (1, 2, 3, "pv", 5), (1, 2, 3, "pv", None)]),
        BEHAVIOR.schema,
    )
    input_dir = StreamInputDir(spark, tmp_path / "in")
    table_path = tmp_path / "out" / "behavior"
    for _ in range(2):
        input_dir.deliver_lines(
            f"1,2,3,pv,{epoch_seconds_at(-5)}",
            f"1,2,3,buy,{epoch_seconds_at(5)}",
            f"01,2,3,buy,{epoch_seconds_at(5)}",
        )
        run_merge_behavior(
            Job(spark, str(tmp_path / "out")), history, input_dir.stream()
        )
        merged = spark.read.parquet(str(table_path))
        assert collect_sorted_rows(merged, "behavior", "ts") == [
            ("buy", 5),
            ("pv", None),
            ("pv", -5),
            ("pv", 5),
        ]
    assert [
        batch_dir.name for batch_dir in (table_path / "day=2025-03-08").iterdir()
    ] == ["batch_id=-1"]
