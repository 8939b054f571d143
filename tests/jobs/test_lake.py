import pytest
from pyspark.sql.functions import col, least, lit, xxhash64

from clickmill.functions.buckets import HOUR_MS
from clickmill.jobs import lake as lake_jobs
from clickmill.jobs import loading
from clickmill.jobs.lake import backfill, compact
from clickmill.plans.catalog import expand_sql
from clickmill.plans.lake.queries import lake_compaction
from clickmill.schemas import LAKE_ROW
from clickmill.session import configured
from clickmill.sinks.folder import CommitId
from clickmill.sinks.lake import Lake
from clickmill.storage import Storage
from tests.support import (
    FIRST_HOUR,
    activities,
    activity,
    crashing,
    crashing_between_moves,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    connect_duckdb,
    write_lines,
)


def append_small_files(lake, appends):
    """Write one small file per append to each of four partitions (two hours, two products)."""
    for batch_id in range(appends):
        rows = [
            activity(hour * HOUR_MS, product_id=product, user_id=batch_id)
            for hour in (0, 1)
            for product in (-1, 7)
        ]
        lake.archive(activities(lake.spark, rows), CommitId("stream", batch_id))


def test_backfill_loads_each_file_exactly_once(warehouse, landing):
    write_lines(landing / "first", line(user_id=1), line(user_id=1), "{")
    assert backfill(warehouse) == 1
    write_lines(landing / "second", line(user_id=2))

    assert backfill(reopen_warehouse(warehouse)) == 1
    assert backfill(reopen_warehouse(warehouse)) == 0
    assert collect_sorted_rows(warehouse.ledger("backfill").read()) == [
        ("first", 0),
        ("second", 1),
    ]
    assert collect_sorted_rows(warehouse.lake.read(), "user_id") == [(1,), (1,), (2,)]


def test_backfill_drains_backlog_in_bounded_batches(warehouse, landing, monkeypatch):
    monkeypatch.setattr(loading, "FILES_PER_LOAD", 2)
    for user_id in range(3):
        write_lines(landing / f"file {user_id}", line(user_id=user_id))

    assert backfill(warehouse) == 3
    assert collect_sorted_rows(warehouse.lake.read(), "user_id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("staged", [False, True])
def test_interrupted_backfill_completes_on_next_run(warehouse, landing, staged):
    write_lines(landing / "file", line(), line(HOUR_MS))
    with crashing_between_moves(1) if staged else crashing(Lake, "stage_activities"):
        backfill(warehouse)

    backfill(reopen_warehouse(warehouse))

    assert collect_sorted_rows(warehouse.lake.read(), "epoch_hour") == [
        (FIRST_HOUR,),
        (FIRST_HOUR + 1,),
    ]


def test_only_skewed_partition_is_split_across_write_tasks(spark, warehouse):
    lake = warehouse.lake
    defaults = activity(input_props=None)
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumns(
        {name: lit(value) for name, value in defaults.items()}
        | {"user_id": xxhash64("id"), "product_id": least(col("id") % 100, lit(1))}
    )

    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        lake.archive(skewed_df, CommitId("stream", 0))

    assert len(lake.read_partitions([FIRST_HOUR], [0]).inputFiles()) == 1
    assert len(lake.read_partitions([FIRST_HOUR], [1]).inputFiles()) >= 4
    assert lake.read().count() == 90_000


def test_read_partitions_prunes_files_and_preserves_schema(warehouse):
    append_small_files(warehouse.lake, appends=1)

    result_df = warehouse.lake.read_partitions(
        [FIRST_HOUR, FIRST_HOUR - 5], products=[-1]
    )

    assert len(result_df.inputFiles()) == 1
    assert result_df.schema == LAKE_ROW
    assert collect_sorted_rows(result_df, "epoch_hour", "product_id") == [
        (FIRST_HOUR, -1)
    ]
    assert collect_sorted_rows(warehouse.lake.read_partitions([0])) == []


@pytest.mark.parametrize("moves", [None, 0, 2, 10])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(warehouse, moves):
    append_small_files(warehouse.lake, appends=2)
    rows_before = collect_sorted_rows(warehouse.lake.read())
    with crashing(Storage, "move") if moves is None else crashing_between_moves(moves):
        compact(warehouse.lake)

    compact(reopen_warehouse(warehouse).lake)

    assert collect_sorted_rows(warehouse.lake.read()) == rows_before
    assert len(warehouse.lake.read().inputFiles()) == 4


def test_compaction_respects_hour_range_and_rows_per_file(warehouse, monkeypatch):
    monkeypatch.setattr(lake_jobs, "FILES_PER_SWAP", 5)
    lake = warehouse.lake
    append_small_files(lake, appends=6)

    compact(lake, range(FIRST_HOUR, FIRST_HOUR + 1), file_rows=3)

    assert len(lake.read_partitions([FIRST_HOUR], [7]).inputFiles()) == 2
    assert len(lake.read_partitions([FIRST_HOUR + 1], [7]).inputFiles()) == 6
    assert lake.read().count() == 24


def test_compaction_preserves_all_streamed_activities(spark, odd_store):
    """Before compaction, a partition has one file per eight-hour batch that wrote to it."""
    summary_sql = """SELECT time_stamp // 3600000, product_id, count(*), count(DISTINCT user_id),
            sum(retail_price), count(DISTINCT arrival_ms // 28800000), min(1)
        FROM ({{valid_messages}}) GROUP BY ALL ORDER BY ALL"""

    actual = collect_sorted_rows(lake_compaction(spark, odd_store))

    assert actual == connect_duckdb(odd_store).sql(expand_sql(summary_sql)).fetchall()
    assert any(files_before > 1 for *_, files_before, _ in actual)
