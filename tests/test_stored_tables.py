from datetime import date

import pytest
from pyspark.sql import functions as F

from shopsignal.storage import Location, get_shared_folder
from shopsignal.streaming import tables
from shopsignal.streaming.ranges import Ranges
from shopsignal.streaming.tables import KeyedTable, LogTable, get_current_rows
from tests.support import make_df, collect_sorted_rows

SCHEMA = "key string, ts timestamp, value bigint"


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = LogTable(Location(spark, str(tmp_path)), SCHEMA, dated_by="ts")
    rows = [("a", -1, 1), ("b", 0, 2)]
    for _ in range(2):
        assert table.append(make_df(spark, rows, SCHEMA), 0) == [
            date(2025, 3, 8),
            date(2025, 3, 9),
        ]
    assert collect_sorted_rows(table.read()) == rows
    assert (
        collect_sorted_rows(table.read([date(2025, 3, 9), date(2025, 3, 10)]))
        == rows[1:]
    )
    assert sorted(partition_dir.name for partition_dir in tmp_path.iterdir()) == [
        "day=2025-03-08",
        "day=2025-03-09",
    ]


def test_failed_write_commits_no_rows(spark, tmp_path):
    table = LogTable(Location(spark, str(tmp_path)), "id bigint")
    fail_on_last_row = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("broken")
    )
    with pytest.raises(Exception, match="broken"):
        table.append(spark.range(8).withColumn("id", fail_on_last_row), 0)
    assert table.read().isEmpty()


@pytest.mark.parametrize("dated_by", ["ts", None])
def test_revise_upserts_moves_and_retracts_rows(spark, tmp_path, dated_by):
    table = KeyedTable(Location(spark, str(tmp_path)), SCHEMA, dated_by, key=["key"])
    initial_rows = [
        (None, 0, 1),
        ("changed", 0, 1),
        ("kept", 0, 1),
        ("moved", 0, 1),
        ("withdrawn", 0, 1),
    ]
    updated_rows = [
        (None, 0, None),
        ("added", 0, 1),
        ("changed", 0, 2),
        ("kept", 0, 1),
        ("moved", -1, 1),
    ]
    table.append(make_df(spark, initial_rows, SCHEMA), 9)
    table.revise(table.read(), make_df(spark, updated_rows, SCHEMA), 10)
    assert collect_sorted_rows(table.read()) == updated_rows
    assert collect_sorted_rows(table.read(before=10)) == initial_rows
    assert (
        collect_sorted_rows(table.read(part=lambda df: df.filter("key < 'l'")))
        == updated_rows[1:4]
    )
    changes = collect_sorted_rows(
        table.written_by(10).filter("key <> 'moved'"), "key", "retracted"
    )
    assert changes == [("added", False), ("changed", False), ("withdrawn", True)]


@pytest.mark.parametrize("dated_by", ["ts", None])
def test_compacting_old_batches_preserves_read_results(
    spark, tmp_path, monkeypatch, dated_by
):
    monkeypatch.setattr(tables, "PACK_SIZE", 3)
    table = KeyedTable(Location(spark, str(tmp_path)), SCHEMA, dated_by, key=["key"])
    expected = []
    for batch_id in range(10):
        previous_df = table.read(before=batch_id)
        assert collect_sorted_rows(previous_df) == expected
        expected = [
            (f"only in {batch_id}", 0, 0),
            ("rising", 0, batch_id),
            ("steady", 0, 0),
            ("walker", batch_id, 0),
        ]
        table.revise(previous_df, make_df(spark, expected, SCHEMA), batch_id)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(
            get_current_rows(spark.read.parquet(str(tmp_path)), ["key"])
        )
        == expected
    )
    assert ("rising", 0, 4) in collect_sorted_rows(table.read(before=5))


@pytest.mark.parametrize(
    "limit, ranges",
    [(9, [(1, 3), (5, 5), (20, 21)]), (2, [(1, 5), (20, 21)]), (1, [(1, 21)])],
)
def test_covering_ranges_exclude_largest_gaps(limit, ranges):
    assert (
        list(Ranges.covering([(20, 21), (1, 2), (3, 3), (2, 2), (5, 5), (9, 8)], limit))
        == ranges
    )
    assert list(Ranges.covering([], limit)) == []


def test_sparse_ids_are_covered_by_bounded_number_of_ranges(spark):
    ids = (
        spark.range(10_000)
        .select(F.xxhash64("id").alias("id"))
        .union(make_df(spark, [(-(2**63),)], "id bigint"))
    )
    ranges = Ranges.of(ids, "id", "id")
    assert len(ranges.bounds) == 32 and ranges.select(ids, "id").count() == 10_001


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
