"""Helpers for building small inputs and comparing results."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shopsignal.functions.time import SECOND
from shopsignal.sources.lines import LINE_SCHEMA
from shopsignal.sources.tables import SCHEMAS, stream_parquet
from shopsignal.sql import load_sql_definition
from shopsignal.streaming.job import Job

ORIGIN = datetime(2025, 3, 9, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return ORIGIN + timedelta(seconds=seconds)


def epoch_seconds_at(seconds: int) -> int:
    return int(timestamp_at(seconds).timestamp())


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Timestamps may be given as seconds after ``ORIGIN``."""
    columns = {}
    for index, field in enumerate(schema.split(",")):
        name, dtype = field.split()
        values = [row[index] for row in rows]
        if dtype == "timestamp":
            values = [
                timestamp_at(value) if isinstance(value, int | float) else value
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def numbered(rows) -> list[tuple]:
    """Prepend a 1-based arrival sequence number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def _normalize_value(value):
    if isinstance(value, datetime):
        return (value - ORIGIN).total_seconds()
    return round(value, 9) if isinstance(value, float) else value


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows in sorted order, nulls first, with timestamps as seconds after ``ORIGIN``."""
    rows = to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_shop(directory: Path, **tables) -> str:
    """Write all shop tables as Parquet. Tables that are not provided are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def connect(shop: str):
    conn = duckdb.connect()
    conn.execute("set timezone = 'UTC'")
    for name in SCHEMAS:
        conn.execute(f"create view {name} as from '{shop}/{name}.parquet'")
    return conn


def run_sql(shop: str, query: str) -> list[tuple]:
    return to_tuples(connect(shop).sql(query).to_arrow_table())


def run_reference_sql(shop: str, name: str) -> list[tuple]:
    """Run the named SQL definition in DuckDB and return its sorted rows."""
    return run_sql(shop, f"select * from ({load_sql_definition(name)}) order by all")


def assert_matches_sql(df, query: str, shop: str, may_be_empty: bool = False) -> None:
    """Assert that the DataFrame has the same schema and rows as the query result, ignoring row order."""
    conn = connect(shop)
    conn.register("actual", df.toArrow())
    conn.execute(f"create table expected as {query}")
    assert [column[:2] for column in conn.sql("describe actual").fetchall()] == [
        column[:2] for column in conn.sql("describe expected").fetchall()
    ]
    columns = ", ".join(
        f'round("{name}", 8)' if dtype == "double" else f'"{name}"'
        for name, dtype in df.dtypes
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        extra_rows = conn.sql(
            f"select {columns} from {left} except all select {columns} from {right}"
        ).fetchall()
        assert (
            not extra_rows
        ), f"{len(extra_rows)} rows are only {left}, such as {extra_rows[:3]}"
    assert may_be_empty or conn.sql("select count(*) from expected").fetchall() != [
        (0,)
    ]


def assert_matches_definition(
    df, name: str, shop: str, may_be_empty: bool = False
) -> None:
    assert_matches_sql(df, load_sql_definition(name), shop, may_be_empty)


def assert_same_rows(df, expected) -> None:
    assert Counter(collect_sorted_rows(df)) == Counter(expected)


@contextmanager
def side_by_side(request, spark, check):
    """Run ``check`` for a module's selected test cases in a thread pool, each in its own Spark session.

    Small Spark jobs spend most of their time waiting, so concurrency is much faster. Yields futures keyed by test ID.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    cases = [case for case in cases if request.fixturename in case.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case.nodeid: pool.submit(check, spark.newSession(), **case.callspec.params)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


class StreamInputDir:
    """An input directory for a streaming file source, to which tests write rows as Parquet files."""

    def __init__(self, spark, directory: Path, schema: str = LINE_SCHEMA):
        directory.mkdir(parents=True)
        self._spark = spark
        self._folder = directory
        self._schema = schema
        self._deliveries = 0
        self._lines = 0

    def deliver(self, rows) -> None:
        self._deliveries += 1
        staging_path = self._folder / f"_{self._deliveries}"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        os.utime(staging_path, (self._deliveries, self._deliveries))
        staging_path.rename(self._folder / f"{self._deliveries:04}.parquet")

    def deliver_lines(self, *lines: str) -> None:
        self.deliver(list(enumerate(lines, start=self._lines + 1)))
        self._lines += len(lines)

    def stream(self, files_per_batch: int | None = None):
        return stream_parquet(
            self._spark, str(self._folder), self._schema, files_per_batch
        )


@dataclass
class ContinuousJob(Job):
    """A streaming job that polls its input and is stopped once all available data is processed."""

    follow: timedelta = SECOND / 10

    def wait_for(self, queries) -> None:
        for query in reversed(queries):
            query.processAllAvailable()
