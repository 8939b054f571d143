"""Test data builders and assertion helpers."""

import json
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.functions.buckets import HOUR_MS, to_millis
from clickmill.functions.wire import WIRE_NAMES
from clickmill.sources.tables import TABLE_SCHEMAS
from clickmill.storage import Storage
from clickmill.streaming.runner import run_available_now
from clickmill.warehouse import Warehouse

Rows = Iterable[Mapping[str, Any] | Sequence[Any]]

MIDNIGHT_MS = to_millis("2025-03-30")
FIRST_HOUR = MIDNIGHT_MS // HOUR_MS


def activity(after_ms: int = 0, **overrides: Any) -> dict[str, Any]:
    """Build a view event at ``MIDNIGHT_MS + after_ms``, with optional field overrides."""
    return {
        "time_stamp": MIDNIGHT_MS + after_ms,
        "product_id": 1001,
        "user_id": 1,
        "referrer": "site",
        "retail_price": 10,
        "product_discount_pct": 0,
        "cart_discount_pct": 0,
        "action_code": 0,
        "margin_pct": 10,
        "input_props": {},
    } | overrides


def to_wire_fields(row: Mapping[str, Any]) -> dict[str, Any]:
    return {WIRE_NAMES[name]: value for name, value in row.items()}


def line(after_ms: int = 0, **overrides: Any) -> str:
    """Build an ``activity`` event and serialize it as compact JSON."""
    payload = to_wire_fields(activity(after_ms, **overrides))
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings with timestamps in epoch milliseconds."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    target_schema = to_arrow_schema(schema)
    timestamp_ms_type = pa.timestamp("ms", "UTC")
    input_fields = [
        (
            field.with_type(timestamp_ms_type)
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in target_schema
    ]
    return pa.Table.from_pylist(records, pa.schema(input_fields)).cast(target_schema)


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def activities(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, schemas.ACTIVITY, rows)


def append_file(directory: Path, schema: StructType, rows: Rows) -> None:
    """Add a Parquet file to a directory atomically, since a stream may be reading from it."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(schema, rows), directory / ".draft")
    (directory / ".draft").rename(directory / filename)


def write_lines(path: Path, *lines: str) -> None:
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


def read_rows(store: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{store}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(store: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the store's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(store, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small float differences."""

    def sort_key(row: Mapping[str, Any]) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    def approx_if_float(value: Any) -> Any:
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    assert actual.column_names == expected.column_names
    assert sorted(actual.to_pylist(), key=sort_key) == [
        {name: approx_if_float(value) for name, value in row.items()}
        for row in sorted(expected.to_pylist(), key=sort_key)
    ]


def reopen_warehouse(warehouse: Warehouse, **settings: Any) -> Warehouse:
    """Reopen the warehouse to simulate a process restart, with optional settings overrides."""
    return Warehouse(warehouse.spark, replace(warehouse.settings, **settings))


def get_state_row_counts(query: StreamingQuery) -> list[int]:
    """Return the state row count of each stateful operator after the query's last batch."""
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def eventually(condition: Callable[[], bool], timeout_seconds: float = 120) -> bool:
    """Poll until the condition is true or the timeout expires, and return its final value."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


@contextmanager
def crashing(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a method to fail after ``after_calls`` calls, and expect the block to raise."""
    original_method = getattr(owner, method)
    remaining_calls = iter(range(after_calls))

    def call_or_fail(*args: Any, **kwargs: Any) -> Any:
        if next(remaining_calls, None) is None:
            raise OSError("crash made up for the test")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, call_or_fail), pytest.raises(
        Exception, match="made up"
    ):
        yield


@contextmanager
def crashing_after(owner: type, method: str) -> Iterator[None]:
    """Patch a method to fail right after it completes, and expect the block to raise."""
    original_method = getattr(owner, method)

    def call_then_fail(*args: Any, **kwargs: Any) -> None:
        original_method(*args, **kwargs)
        raise OSError("crash made up for the test")

    with mock.patch.object(owner, method, call_then_fail), pytest.raises(
        Exception, match="made up"
    ):
        yield


@contextmanager
def crashing_between_moves(done: int) -> Iterator[None]:
    """Fail a commit after at most ``done`` file renames, and expect the block to raise."""
    original_move_all = Storage.move_all

    def move_subset(storage: Storage, root: str, moves: DataFrame) -> None:
        original_move_all(storage, root, moves.limit(done))

    with mock.patch.object(Storage, "move_all", move_subset), crashing_after(
        Storage, "move_all"
    ):
        yield


class FakeBroker:
    """File-based broker that appends messages to a topic directory and runs jobs over them."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._topics = warehouse.settings.message_topics()
        self._next_offsets: Counter[int] = Counter()

    def send(self, *values: str | None, after_ms: int = 0, partition: int = 0) -> None:
        """Append messages with an arrival time of ``MIDNIGHT_MS + after_ms``."""
        offset_value_pairs = enumerate(values, start=self._next_offsets[partition])
        rows = [
            ("web", partition, offset, None, value, MIDNIGHT_MS + after_ms)
            for offset, value in offset_value_pairs
        ]
        self._next_offsets[partition] += len(values)
        append_file(Path(self._topics.path), schemas.TOPIC_MESSAGE, rows)

    def run(
        self,
        job: Callable[[DataFrame, Warehouse], DataStreamWriter],
        idle_batches: bool = False,
        **settings: Any,
    ) -> StreamingQuery:
        """Run a job from its checkpoint until all available messages are processed."""
        warehouse = reopen_warehouse(self._warehouse, **settings)
        messages = self._topics.stream(warehouse.spark)
        return run_available_now(
            warehouse.spark, job(messages, warehouse), idle_batches
        )
