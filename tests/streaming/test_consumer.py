import json
from pathlib import Path

import pytest

from clickmill.functions.buckets import DAY_MS
from clickmill.jobs import serving
from clickmill.operators.parsing import validate_activities
from clickmill.schemas import COUNT_COLUMNS, OFFSET_RANGE, TOPIC_MESSAGE
from clickmill.sinks.external import ExternalTable
from clickmill.sinks.folder import CommitId, ParquetFolder
from clickmill.sinks.keyed import KeyedTable
from clickmill.sinks.mirror import FOLDER
from clickmill.sources import tables
from clickmill.sources.topics import KafkaTopics, StartPosition
from clickmill.streaming.consumer import ActivityConsumer
from clickmill.streaming.positions import get_resume_offsets
from clickmill.streaming.runner import run_available_now
from tests.support import (
    MIDNIGHT_MS,
    activities,
    activity,
    crashing,
    make_df,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    get_state_row_counts,
)

# A batch can fail before it upserts totals, publishes lake rows or publishes offsets.
FAIL_BEFORE_TOTALS = (KeyedTable, "upsert", 0)
FAIL_BEFORE_LAKE = (ParquetFolder, "publish", 0)
FAIL_BEFORE_OFFSETS = (ParquetFolder, "publish", 1)


def consume(warehouse, **settings):
    return run_available_now(
        warehouse.spark, ActivityConsumer(reopen_warehouse(warehouse, **settings)).job()
    )


def outputs(warehouse):
    """Return the stored hourly counts, the user IDs in the lake and the logged offset ranges."""
    return (
        collect_sorted_rows(warehouse.hourly_totals.read(), *COUNT_COLUMNS),
        [
            user_id
            for (user_id,) in collect_sorted_rows(warehouse.lake.read(), "user_id")
        ],
        collect_sorted_rows(
            warehouse.offset_log.read(), "partition_id", "from_offset", "until_offset"
        ),
    )


def test_restart_resumes_totals_and_offsets(warehouse, broker, caplog):
    broker.send(line(user_id=1), None, line(user_id=2, action_code=1))
    consume(warehouse, skip_backlog=False)
    broker.send(line(user_id=3, action_code=2))
    consume(warehouse)
    output_tables = warehouse.lake, warehouse.offset_log, warehouse.hourly_totals
    files_before = [sorted(Path(table.path).rglob("*")) for table in output_tables]

    consume(warehouse)

    assert [
        sorted(Path(table.path).rglob("*")) for table in output_tables
    ] == files_before
    assert outputs(warehouse) == ([(3, 1, 1)], [1, 2, 3], [(0, 0, 3), (0, 3, 4)])
    assert "consumer batch 0 rejected 1 invalid records" in caplog.text


@pytest.mark.parametrize("crash", [FAIL_BEFORE_TOTALS, FAIL_BEFORE_OFFSETS])
def test_batch_replayed_after_crash_is_counted_once(warehouse, broker, crash):
    broker.send(line(user_id=1), line(user_id=2))
    with crashing(*crash):
        consume(warehouse, skip_backlog=False)
    broker.send(line(user_id=3))

    consume(warehouse)

    assert outputs(warehouse) == ([(3, 0, 0)], [1, 2, 3], [(0, 0, 2), (0, 2, 3)])


@pytest.mark.parametrize(
    "crash", [FAIL_BEFORE_TOTALS, FAIL_BEFORE_LAKE, FAIL_BEFORE_OFFSETS]
)
def test_crash_with_checkpoint_loss_does_not_double_count(
    warehouse, broker, tmp_path, crash
):
    warehouse = reopen_warehouse(
        warehouse, skip_backlog=False, continue_stored_totals=True
    )
    broker.send(line(user_id=1), line(user_id=2))
    with crashing(*crash):
        consume(warehouse)
    broker.send(line(user_id=3))

    consume(warehouse, checkpoint_path=str(tmp_path / "new-checkpoint"))

    totals, user_ids, offset_ranges = outputs(warehouse)
    assert (totals, user_ids) == ([(3, 0, 0)], [1, 2, 3])
    assert [offset for _, *bounds in offset_ranges for offset in range(*bounds)] == [
        0,
        1,
        2,
    ]


def test_first_run_skips_backlog_and_next_run_resumes_from_offset_log(
    warehouse, broker, tmp_path
):
    broker.send(line(user_id=1))
    consume(warehouse)
    broker.send(line(user_id=2))

    consume(warehouse, checkpoint_path=str(tmp_path / "new-checkpoint"))

    assert outputs(warehouse) == ([(1, 0, 0)], [2], [(0, 1, 1), (0, 1, 2)])


@pytest.mark.parametrize(("continued", "views"), [(False, 1), (True, 3)])
def test_idle_key_keeps_stored_row_and_resets_unless_totals_are_continued(
    warehouse, broker, continued, views
):
    warehouse = reopen_warehouse(
        warehouse, idle_timeout_ms=1, continue_stored_totals=continued
    )
    broker.send(*(line(product_id=product_id) for product_id in (1, 1, 2, 2)))
    consume(warehouse, skip_backlog=False)
    broker.send(line(product_id=2))

    query = consume(warehouse)

    assert get_state_row_counts(query) == []
    totals = collect_sorted_rows(
        warehouse.hourly_totals.read(), "product_id", "view_count"
    )
    assert totals == [(1, 2), (2, views)]


def test_backlog_is_read_once_in_bounded_batches(warehouse, broker, monkeypatch):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    broker.send(line(), line())
    broker.send(line())

    query = consume(warehouse, skip_backlog=False)

    assert sorted(progress.numInputRows for progress in query.recentProgress) == [1, 2]


@pytest.mark.parametrize(
    ("close", "table"),
    [(serving.age_out, "aged_totals"), (serving.close_days, "daily_totals")],
)
def test_late_view_for_closed_day_is_counted_once(warehouse, broker, close, table):
    for view_count in (3, 1):
        broker.send(*[line()] * view_count)
        consume(warehouse, skip_backlog=False)
        close(warehouse, MIDNIGHT_MS + DAY_MS)
    previous_version = getattr(warehouse, table).version()

    close(warehouse, MIDNIGHT_MS + DAY_MS)

    assert getattr(warehouse, table).version() == previous_version
    assert collect_sorted_rows(getattr(warehouse, table).read(), "view_count") == [(4,)]
    assert collect_sorted_rows(warehouse.hourly_totals.read()) == []


def test_idle_kafka_partitions_are_logged_and_resumed(spark, warehouse):
    """Use a placeholder broker address and a synthetic checkpoint offsets file."""
    kafka = KafkaTopics("broker.invalid:9092", ["web"])
    offsets_dir = Path(warehouse.settings.checkpoint("consumer"), "offsets")
    offsets_dir.mkdir(parents=True)
    (offsets_dir / "0").write_text('v1\n{"batchWatermarkMs":0}\n{"web":{"1":40,"0":8}}')
    messages_df = make_df(
        spark, TOPIC_MESSAGE, [("web", 0, 7, None, line(), MIDNIGHT_MS)]
    )

    consumer = ActivityConsumer(warehouse, kafka)
    consumer.store_batch(
        validate_activities(messages_df, "msg_value"), CommitId("stream", 0)
    )

    assert outputs(warehouse)[2] == [(0, 7, 8), (1, 40, 40)]
    resume_options = kafka.read_options(
        StartPosition(get_resume_offsets(warehouse.offset_log.read()), resumed=True)
    )
    assert json.loads(resume_options["startingOffsets"]) == {"web": {"0": 8, "1": 40}}


def test_mirror_recovers_from_failed_write_and_syncs_repairs(
    warehouse, broker, tmp_path
):
    mirror = ExternalTable(FOLDER, {"path": str(tmp_path / "mirror")})
    warehouse = reopen_warehouse(warehouse, totals_mirror=mirror, skip_backlog=False)
    broker.send(line(product_id=1), line(product_id=2))
    with crashing(KeyedTable, "upsert", after_calls=1):
        consume(warehouse)

    def collect_mirror_rows():
        return collect_sorted_rows(
            warehouse.totals_mirror.read(), "product_id", "view_count"
        )

    assert collect_mirror_rows() == []
    consume(warehouse, checkpoint_path=str(tmp_path / "new-checkpoint"))
    assert collect_mirror_rows() == [(1, 1), (2, 1)]
    history_df = activities(
        warehouse.spark, [activity(product_id=product_id) for product_id in (2, 2, 3)]
    )
    serving.repair_day(history_df, warehouse, MIDNIGHT_MS)
    assert collect_mirror_rows() == [(2, 2), (3, 1)]
    serving.restore_day_from_lake(warehouse, MIDNIGHT_MS)
    assert collect_mirror_rows() == [(1, 1), (2, 1)]


def test_resumes_from_external_offsets_and_writes_to_external_tables(
    spark, warehouse, broker, tmp_path
):
    totals_table = ExternalTable("parquet", {"path": str(tmp_path / "totals")})
    offsets_table = ExternalTable(
        "parquet", {"path": str(tmp_path / "log")}, {"partition_id": "partition"}
    )
    offsets_table.write(make_df(spark, OFFSET_RANGE, [("web", 0, 0, 1)]))
    broker.send(line(action_code=1), line(action_code=2))
    broker.send(line(), partition=5)

    consume(
        warehouse,
        totals_mirror=totals_table,
        offsets_mirror=offsets_table,
        continue_stored_totals=True,
    )

    assert collect_sorted_rows(totals_table.read(spark), *COUNT_COLUMNS) == [(1, 0, 1)]
    assert collect_sorted_rows(offsets_table.read(spark)) == [
        ("web", 0, 0, 1),
        ("web", 0, 1, 2),
    ]
